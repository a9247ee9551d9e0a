"""Licence lookup on made-up variants of known texts."""

from __future__ import annotations

from kitchenledger.llm import licenses


def test_variants_are_found_and_others_are_not(spark):
    mit = licenses.KNOWN["MIT"]
    rows = [(1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")), (2, mit + " More."),
            (3, None), (4, ""), (5, "© 1999 A\nreleased under the mit licence"), (5, "x " * 50000), (None, mit)]
    frame = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, license string")
    out = licenses.scan_licenses(frame, licenses.known_licenses(spark)).collect()
    assert sorted((str(r.doc_id), str(r.license)) for r in out) == [
        ("1", "MIT"), ("2", "None"), ("3", "None"), ("4", "None"), ("5", "MIT notice"), ("5", "None"), ("None", "MIT")]
    assert licenses.scan_licenses(frame.limit(0), licenses.known_licenses(spark)).count() == 0


def test_licences_inside_documents_are_found(spark):
    mit = licenses.KNOWN["MIT"]
    bsd = next(r.text for r in licenses.known_licenses(spark).collect() if r.license == "BSD-3-Clause")
    cases = [  # made-up documents
        ("MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit, "MIT"),
        ("Some prose.\nThis work is licensed under the GNU General Public License, version 3.\nMore.", "GPL-3.0 notice"),
        ("Some prose.\r\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0 notice"),
        ("# Licensed under the Apache\n# License, Version 2.0.\n\nReleased under the MIT License.", "Apache-2.0 notice, MIT notice"),
        ("BSD 3-Clause License\n\nCopyright (c) 2001, Acme\nAll rights reserved.\n\n" + bsd.replace(
            "the copyright holder nor", "Acme Works\nnor").replace("COPYRIGHT HOLDER ", "COPYRIGHT\nOWNER "), "BSD-3-Clause"),
        ("It was not released under the MIT License.", None), ("Released under the MIT License that\nnobody read.", None),
        ("Released under the MIT License for now.\nReleased under the MIT License.", "MIT notice")]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    out = {r.doc_id: r for r in licenses.scan_licenses(frame, licenses.known_licenses(spark)).collect()}
    assert [out[i].license for i in range(len(cases))] == [name for _, name in cases]


def test_every_known_text_is_found_in_a_document(spark):
    known = licenses.known_licenses(spark).where("length(text) > 150")
    rows = known.selectExpr("license AS doc_id", "concat('Above.\n', text, '\nBelow.') AS text")
    found = licenses.scan_licenses(rows, licenses.known_licenses(spark)).collect()
    assert len(found) > 20 and all(r.doc_id in (r.license or "").split(", ") for r in found)


def test_digests_of_line_runs_match_a_search_of_all_runs(spark):
    texts = ["a b", "a b c", "b c", "c a", "a b c a b"]  # made-up licences that overlap
    documents = ["a b\nc a", "a\nb c\na b", "x a b\nb c", "c\na\nb\nc\na\nb", "b\n\nc x", "a b c a b", "", "a"]
    known = spark.createDataFrame([(f"L{i}", t) for i, t in enumerate(texts)], "license string, text string")
    frame = spark.createDataFrame([*enumerate(documents)], "doc_id long, text string")

    def held(text):
        lines = [x for x in text.split("\n") if x]
        runs = {" ".join(lines[i:j]) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)}
        return ", ".join(f"L{i}" for i, t in enumerate(texts) if t in runs) or None

    found = {r.doc_id: r.license for r in licenses.scan_licenses(frame, known).collect()}
    assert found == {i: held(t) for i, t in enumerate(documents)}
