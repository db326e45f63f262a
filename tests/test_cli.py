"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from material_ledger.cli import main
from tests.builders import arrow_table, article, fact, label, write_tables


def test_writes_report_with_given_settings(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        articles=[article(1)],
        article_properties=[label(1, "cashmere")],
        article_day=[
            fact(1, 3, "2024-03-01", "DE"),
            fact(1, 9, "2024-08-01", "DE"),
            fact(1, 5),
        ],
    )
    output = str(tmp_path / "output")
    options = (
        "--year 2024 --end 2024-06-30 --countries DE --standard-lexicon --format json"
    )
    main(
        [
            "matched_declaration",
            "--source",
            source,
            "--output",
            output,
            *options.split(),
        ]
    )
    (row,) = spark.read.json(output).collect()
    assert (row.material, row.total_weight) == ("kasjmier", 3.0)


def test_table_option_overrides_input_table_name(spark, capsys):
    spark.createDataFrame(
        arrow_table("articles", [article(7, 999_999)])
    ).createTempView("master")
    main(
        "article_weights --database absent --table articles master --weight-cap 1234".split()
    )
    assert "|1234 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("annual_declaration_run --source x", "needs --target"),
        ("material_share --source x --target y", "takes no --target"),
        ("material_share --source x --table sales y", "no input called sales"),
        ("material_share --source x --end 2020-01-01", "ends before it starts"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert message in capsys.readouterr().err


def test_help_includes_command_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Kilograms of each material per listed" in capsys.readouterr().out


def test_scope_lists_are_read_verbatim_from_text_files(spark, tmp_path):
    suppliers = [' "Één", B.V. ', '"Één", B.V.', "", "S1"]
    source = write_tables(
        tmp_path / "source",
        articles=[
            article(article_id, preferred_supplier_name=name)
            for article_id, name in enumerate(suppliers)
        ],
        article_day=[fact(article_id, 1) for article_id in range(4)],
    )
    (tmp_path / "suppliers.txt").write_bytes(
        f"{suppliers[0]}\r\n\n{suppliers[0]}".encode()
    )
    options = f"--scope-suppliers {tmp_path}/suppliers.txt --output {tmp_path}/output"
    main(["unmatched_declaration", "--source", source, *options.split()])
    assert [
        row.article_id for row in spark.read.parquet(f"{tmp_path}/output").collect()
    ] == [0]
