"""Tests for the strict, sectioned and decimal label parsers, using synthetic labels."""

from __future__ import annotations

from collections import defaultdict

import pytest

from material_ledger import Tables
from material_ledger.plans import labels
from material_ledger.sources.standard_lexicon import with_standard_lexicon
from tests.builders import attribute, label, write_tables
from tests.compare import assert_rows, query

STRICT_CASES = [
    ("100% Katoen", "katoen - 100", False),
    ("80% katoen, 20% polyester", "katoen - 80; polyester - 20", True),
    ("95% Viscose/5% Elastan", "viscose - 95; elastaan - 5", True),
    ("Wol", "wol - 100", False),
    ("linnen 55%, viscose 45%", "linnen - 55; viscose - 45", False),
    ("100% P.U.", "polyurethaan - 100", True),
    ("Suède", "suede - 100", True),
    ("50% nylon, 50% polyamide", "polyamide - 50; polyamide - 50", True),
    ("katoen/linnen", "katoen - 100; linnen - 100", False),
    ("80 % katoen, 20 % wol", "katoen - 100; wol - 100", False),
    ("97.5% katoen, 2.5% elastaan", "katoen - 975; elastaan - 25", False),
    ("97,5% katoen, 2,5% elastaan", "katoen - 5; elastaan - 5", False),
    ("80% katoen 20% polyester", "", False),
    ("70% biologisch katoen, 30% acryl", "acryl - 30", False),
    ("100% velvet", "", True),
    ("0% zijde, 100% wol", "zijde - 0; wol - 100", False),
    ("925 sterling  zilver", "sterling zilver - 100", False),
    ("90% polyamide, 10% Lycra®", "polyamide - 90; elastaan - 10", True),
    ("100% Tencel™", "", False),
    ("10% lycra ®", "", False),
    ("voering: 100% polyester", "", False),
    ("coated\xa0\xa0leer", "leer - 100", True),
    ("katoen,,/", "katoen - 100", False),
    ("50% 30% wol", "wol - 50", False),
    ("080% wol", "wol - 80", False),
    ("٨٠% wol", "wol - 100", False),
    ("50% wol; 50% acryl", "", False),
    (f"{'7' * 45}% wol", f"wol - {'7' * 45}", False),
    (f"{'0' * 15000} x,{' ' * 15000}5% wol", "wol - 5", False),
    ("", "", False),
    (None, "", False),
]

SECTIONED_CASES = {
    "Buitenstof: 97,5% biologisch katoen 2.5 % elastaan; voering: polyester": [
        ("shell", "katoen", "biologisch", 97.5, True),
        ("shell", "elastaan", None, 2.5, True),
        ("lining", "polyester", None, 100, False),
    ],
    "wol 80% Lycra™ 20%\nVulling 100% P.U.": [
        ("main", "wol", None, 80, True),
        ("main", "elastaan", None, 20, True),
        ("filling", "polyurethaan", None, 100, True),
    ],
    "100% leer zool: 100% rubber. Losse kraag: zijde": [
        ("main", "leer", None, 100, True),
        ("sole", None, "rubber", 100, True),
        ("losse kraag", "zijde", None, 100, False),
    ],
    "６０％ cotton, linnen en wol": [
        ("main", "katoen", None, 60, True),
        ("main", "linnen", None, 20, False),
        ("main", "wol", None, 20, False),
    ],
    "verguld sterling zilver": [("main", "sterling zilver", "verguld", 100, False)],
    "katoen acryl": [
        ("main", "katoen", None, 50, False),
        ("main", "acryl", None, 50, False),
    ],
    "100% katoen. Niet met wol wassen op 30 graden.": [
        ("main", "katoen", None, 100, True)
    ],
    "onbekend": [],
}


@pytest.fixture(scope="module")
def strict_readings(spark, tmp_path_factory):
    rows = [
        label(article_id, text) for article_id, (text, *_) in enumerate(STRICT_CASES)
    ]
    source = write_tables(tmp_path_factory.mktemp("strict"), article_properties=rows)
    return {
        row.article_id: row for row in labels.parse_composition(spark, source).collect()
    }


@pytest.fixture(scope="module")
def sectioned_readings(spark, tmp_path_factory):
    texts = list(SECTIONED_CASES)
    rows = [label(article_id, text) for article_id, text in enumerate(texts)]
    source = write_tables(tmp_path_factory.mktemp("sectioned"), article_properties=rows)
    components_by_text = defaultdict(list)
    for row in sorted(labels.parse_sectioned_labels(spark, source).collect()):
        components_by_text[texts[row.article_id]].append(
            (
                row.section,
                row.material,
                row.qualifier,
                row.percentage,
                row.percentage_stated,
            )
        )
    return components_by_text


@pytest.mark.parametrize("number", range(len(STRICT_CASES)))
def test_strict_parser(strict_readings, number):
    parsed = strict_readings[number]
    assert (parsed.components, parsed.alias_used) == STRICT_CASES[number][1:]


@pytest.mark.parametrize("text", SECTIONED_CASES)
def test_sectioned_parser(sectioned_readings, text):
    assert sectioned_readings[text] == SECTIONED_CASES[text]


def test_sectioned_parser_matches_strict_parser_on_simple_labels(spark, medium_data):
    expected = query(
        medium_data,
        """
        SELECT article_id, list((material, percentage::DOUBLE) ORDER BY part_index) FROM parts
        GROUP BY article_id HAVING bool_and(is_known AND stated IS NOT NULL) AND sum(stated) = 100
        """,
    )
    actual = defaultdict(list)
    for row in sorted(labels.parse_sectioned_labels(spark, medium_data).collect()):
        actual[row.article_id].append((row.material, row.percentage))
    assert len(expected) > 1000
    assert [(article_id, actual[article_id]) for article_id, _ in expected] == expected


def test_blank_vocabulary_entry_does_not_match_missing_labels(spark, tmp_path):
    source = write_tables(
        tmp_path,
        article_properties=[label(1, None), label(2, "")],
        material_vocabulary=[{"material": ""}],
    )
    parsed_df = labels.parse_composition(spark, source)
    assert_rows(parsed_df, [(1, None, "", 0, False), (2, "", "", 0, False)])


def test_decimal_parser(spark, tmp_path):
    texts = ["97.5% Katoen,2,5\xa0% wol", "1.2.3% p.u./onzin/zijde"]
    source = write_tables(
        tmp_path, article_properties=[label(None, text) for text in texts * 2]
    )
    assert_rows(
        labels.parse_decimal_percentages(spark, source),
        [
            (texts[0], 0, "katoen", 97.5),
            (texts[0], 1, "wol", 2.5),
            (texts[1], 0, "polyurethaan", 2.3),
            (texts[1], 1, "zijde", 100.0),
        ],
    )


def test_mention_scan_matches_whole_words_anywhere_in_text(spark, tmp_path):
    description = "Kunstleer. " * 2000 + "Met STERLING-zilver en Suède"
    rows = [label(1, "suede"), *[attribute(1, "T10", "Omschrijving", description)] * 2]
    source = write_tables(tmp_path, article_properties=rows)
    assert_rows(
        labels.scan_material_mentions(spark, source),
        [
            (1, "suede", 2, True),
            (1, "sterling zilver", 1, False),
            (1, "zilver", 1, False),
        ],
    )


def test_standard_lexicon_replaces_vocabulary_and_alias_tables(spark, tmp_path):
    source = write_tables(
        tmp_path, article_properties=[label(1, "70% cashmere, 30% hennep")]
    )
    tables = with_standard_lexicon(spark, Tables.from_parquet(spark, source))
    parsed = labels.parse_composition(spark, tables).first()
    assert parsed.components == "kasjmier - 70; hennep - 30"
    aliases = [row.alias for row in tables["material_aliases"].collect()]
    assert len(set(aliases)) == len(aliases)
