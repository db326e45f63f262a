"""Tests for the licence classifier on unseen wordings. All copyright holders are fictional."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from material_ledger.llm.licence_templates import (
    extract_ngrams,
    extract_ngrams_local,
    split_words,
)
from material_ledger.llm.licences import LicenceModel, scan_licences
from tests.llm.builders import documents, prose

WRAPPED_MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software and associated documentation files (the
# "Software"), to deal in the Software without restriction, including"""

CASES = [
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL"]),
    (
        "Our library comes under the GNU Lesser General Public Licence v2.1 or later.",
        ["LGPL"],
    ),
    ("The server is offered under the AGPLv3.", ["AGPL"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]),
    ("Photo by A. Nobody, CC BY 2.0.", ["CC-BY"]),
    ("Shared as CC BY-NC-SA 3.0.", ["CC-BY-NC-SA"]),
    (
        "Content falls under the Creative Commons Attribution-ShareAlike licence.",
        ["CC-BY-SA"],
    ),
    ("LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.", ["Apache"]),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD"]),
    (WRAPPED_MIT, ["MIT"]),
    ("© 2031 Example Press. All rights reserved.", ["proprietary"]),
    (
        "Released under the MIT License.\nAlso under the Mozilla Public License.",
        ["MIT", "MPL"],
    ),
    (f"{prose(1, 50_000)} released under the MIT License", ["MIT"]),
    ("MIT OR GPL-3.0", ["GPL", "MIT"]),
    (
        "SPDX-License-Identifier: (Apache-2.0 OR MIT) AND BSD-2-Clause",
        ["Apache", "BSD", "MIT"],
    ),
    ("Dual licensed under the MIT and GPL licenses.", ["GPL", "MIT"]),
    (
        "Use it under either the GNU GPL or the GNU LGPL, at your option.",
        ["GPL", "LGPL"],
    ),
    ("This isn't licensed under the GPL, but under the MIT License.", ["MIT"]),
    ("No warranty is provided or not. Licensed under the EPL 2.0.", ["EPL"]),
    ("This project is not licensed under the GPL.", []),
    ("In the EPL 2 0 was the most common score this season.", []),
    ("They wrote an essay on the history of the GNU General Public License.", []),
    ("They studied under MIT professors.", []),
    ("My fishing license expired while I studied at MIT.", []),
    ("Licensed under the Lighthouse Community License.", []),
    ("The general public has rights, and all tables are reserved.", []),
    ("", []),
    (None, []),
]
# Full licence texts, shipped with many Linux distributions.
LICENCE_FOLDER = Path("/usr/share/common-licenses")
FULL_TEXTS = {
    **dict.fromkeys(["GPL-1", "GPL-2", "GPL-3"], ["GPL"]),
    **dict.fromkeys(["LGPL-2", "LGPL-2.1", "LGPL-3"], ["LGPL"]),
    **dict.fromkeys(["GFDL-1.2", "GFDL-1.3", "Artistic"], []),
    "Apache-2.0": ["Apache"],
    # These two also contain "All rights reserved".
    "BSD": ["BSD", "proprietary"],
    "MPL-1.1": ["MPL", "proprietary"],
    "MPL-2.0": ["MPL"],
    "CC0-1.0": ["public-domain"],
}


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    corpus = [
        (doc_id, f"{prose(doc_id, 30)}.\nAll rights reserved.") for doc_id in range(200)
    ]
    return LicenceModel.fit(
        documents(spark, [*corpus, (None, None)]), max_background=100
    )


def test_detects_licence_families_and_labels_other_text_unknown(spark, model):
    texts = (text and f"{prose(1, 40)}.\n{text}\n\n{prose(2, 9)}" for text, _ in CASES)
    rows = list(enumerate(texts))
    scanned = scan_licences(
        documents(spark, [*rows, rows[0], (None, rows[0][1])]), model
    ).collect()
    by_id = {row.doc_id: row for row in scanned}
    assert len(scanned) == len(CASES) + 2 and by_id[None][1:] == by_id[0][1:]
    assert [by_id[n].families for n in range(len(CASES))] == [
        families for _, families in CASES
    ]
    for row in scanned:
        assert row.family in (row.families or ["unknown"])
        assert 0.3 < row.probability <= 1 if row.families else row.probability is None


@pytest.mark.skipif(
    not LICENCE_FOLDER.is_dir(), reason="this system keeps no licence texts"
)
def test_full_text_classification_ignores_cited_licences(spark, model):
    names = [name for name in FULL_TEXTS if (LICENCE_FOLDER / name).exists()]
    docs = documents(
        spark, enumerate((LICENCE_FOLDER / name).read_text() for name in names)
    )
    by_name = {names[row.doc_id]: row for row in scan_licences(docs, model).collect()}
    assert {name: by_name[name].families for name in names} == {
        n: FULL_TEXTS[n] for n in names
    }
    assert all(row.family == [*row.families, "unknown"][0] for row in by_name.values())


def test_aggregates_findings_and_flags_unrecognised_licences(spark, model):
    texts = [
        "Icons are licensed under the MIT License.\n\nGNU GENERAL PUBLIC LICENSE\nVersion 3\n\n"
        "You may link it with a work licensed under the GNU Affero General Public License.",
        "Logo released under CC0.\nLicensed under the Apache License.\n\nLicense: Apache-2.0",
        "Licensed under the Lighthouse Community License.",
    ]
    actual = sorted(scan_licences(documents(spark, enumerate(texts)), model).collect())
    assert [
        (row.family, row.families, row.other_licence is None) for row in actual
    ] == [
        ("GPL", ["GPL", "MIT"], True),
        ("Apache", ["Apache", "public-domain"], True),
        ("unknown", [], False),
    ]


def test_logits_match_locally_summed_weights(spark, model):
    texts = [text for text, _ in CASES if text]
    words_df = documents(spark, enumerate(texts)).withColumn(
        "words", split_words(F.col("text"))
    )
    for text, logits in words_df.select(
        "text", model.logits(extract_ngrams("words"))
    ).collect():
        weights = (model.weights.get(ngram, 0) for ngram in extract_ngrams_local(text))
        assert logits == pytest.approx(sum(weights, model.intercepts))


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    docs = documents(spark, [(1, "Some Mozilla public code, MPL style.")])
    (finding,) = model.findings(docs).collect()
    assert (finding.family, finding.confirmed) == ("MPL", False)
    assert scan_licences(docs, model).select("family", "n_unconfirmed").first() == (
        "unknown",
        1,
    )


def test_paragraph_classification_uses_no_python_udf_or_shuffle(
    spark, model, small_data, capsys
):
    model.findings(spark.read.parquet(f"{small_data}/documents.parquet")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|from_json", capsys.readouterr().out
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
