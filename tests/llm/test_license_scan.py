import re
from math import ceil

from hazardlens.llm.license_scan import FOREIGN, PHRASES, TELLING, TEMPLATES, _stretches, scan_licenses
from tests.llm.rows import documents, odd_texts, sentence

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text, threshold=0.8):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(UPPER))
    text = text or ""
    own = words(text)
    places = {p: [i for i in range(len(own)) if own[i:i + len(p.split())] == p.split()] for p in PHRASES}
    starts = sorted(i for v in places.values() for i in v)
    base = {PHRASES[p] for p, v in places.items() if v}
    score, labels = 0.0, set(base)
    for label, template in TEMPLATES:
        span, wanted = ceil(len(template.split()) / threshold - 1e-9), set(template.split())
        runs = [own[max(0, end - span):end] for end in range(1, len(own) + span)]
        for run in [words(line) for line in text.split("\n")] + runs:
            held = set(run)
            share = len(held & wanted) / len(wanted)
            if share >= threshold - 1e-9 and wanted & TELLING <= held and not held & set(FOREIGN.get(label, [])):
                labels.add(label)
                score = max(score, share)
    return (len(own), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if base else score)


def test_matches_comparing_every_line_with_every_template(spark, rng):
    notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "All rights reserved.",
               "MIT-License, then the Apache (License)\nand MIT\nlicense", "mitlicense mit licenses émit license",
               "general public general public license", "GNU General Public License, version 3",
               "Permission granted, free of charge, to any person obtaining a copy of this software",
               "License All rights are reserved\nrights", "RESERVED rights all", "all_rights_reserved\n", "all rights reserved\u2028",
               "all rights éreserved", "all\nrights\x00reserved"]
    texts = odd_texts() + notices
    for _ in range(120):
        parts = [sentence(rng, rng.randint(0, 12)) for _ in range(3)]
        template = rng.choice(TEMPLATES)[1].split()
        parts.insert(rng.randint(0, 3), " ".join(w for w in template if rng.random() < 0.9))
        texts.append(rng.choice([" ", "\n", ". "]).join(parts))
    rows = scan_licenses(documents(spark, texts, extra=True)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:] == expected(texts[r["doc_id"]]), texts[r["doc_id"]]


NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "licensed under the GNU General Public License, version 2.0": "gpl",
    "This work is licensed under the GNU General Public License version 3.": "gpl",
    "This work is licensed under the Mozilla Public License version 2.0": "",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Licensed under CC BY 4.0.": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "All rights reserved.": "reserved",
}


def test_each_notice_has_only_its_own_label(spark):
    rows = scan_licenses(documents(spark, list(NOTICES))).collect()
    assert {list(NOTICES)[r["doc_id"]]: r["labels"] for r in rows} == NOTICES


def test_notices_that_wrap(spark):
    wrapped = {"# Redistribution and use in source and binary forms, with or without\n"
               "# modification, are permitted provided that": "bsd",
               "x\n * Permission is hereby granted, free of charge, to any\n * person obtaining a copy\n * of this "
               "software and": "mit",
               "Text: Licensed under\nCC BY 4.0. Pictures: licensed under CC\nBY-NC 4.0.": "cc-by,cc-by-nc",
               "all " + "word " * 50 + "\nrights " + "word " * 50 + "\nreserved": ""}
    texts = [("word " * before) + text for text in wrapped for before in (0, 20, 47)]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert [r["labels"] for r in sorted(rows)] == [label for label in wrapped.values() for _ in range(3)]


def test_null_and_repeated_ids_keep_their_own_labels(spark):
    rows = [(None, "All rights reserved."), (5, "All rights reserved."), (5, "no license here"), (None, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labelled = sorted((r["doc_id"] or 0, r["n_words"], bool(r["labels"])) for r in found)
    assert labelled == [(0, 0, False), (0, 3, True), (5, 3, False), (5, 3, True)]


def test_lines_and_windows_come_from_one_read_of_the_texts(spark):
    found = _stretches(documents(spark, ["all rights\nReserved, too", "none", None]), ["reserved"], 2)
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, False, ["all", "rights", "reserved", "too"]), (0, False, ["reserved", "too"]), (0, True, ["reserved", "too"])]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_empty_table(spark):
    assert scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0
