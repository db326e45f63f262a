"""Extract registered domains using rules in Public Suffix List format.

``co.uk`` is a public suffix under which anyone can register a name. The wildcard ``*.ck`` makes
every name directly under ``ck`` a public suffix, and ``!www.ck`` is an exception to it. Exception
rules take precedence, followed by the rule with the most labels. If no rule matches, the suffix is
the host's last label.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.llm.corpus import lower_ascii
from material_ledger.operators.lookup import Lookup

# Country-code TLDs that register names under a second-level label, and the labels commonly used.
_COUNTRIES = """ae ar at au bd bo br cn co cr cy do ec eg es gh gr gt hk id il in ir jo jp ke kr kw
    lb lk ma mt mx my ng nz pe ph pk pl pt py qa rs sa sg th tr tw tz ua ug uk uy ve vn za zw"""
_SECOND_LABELS = "ac co com edu go gob gov mil ne net or org"
# Country-code wildcard rules, and hosting services that give each customer a subdomain.
_OTHER_RULES = """*.ck !www.ck *.er *.fk *.jm *.mm *.np *.pg *.sch.uk appspot.com azurewebsites.net
    blogspot.com cloudfront.net github.io gitlab.io herokuapp.com netlify.app pages.dev
    readthedocs.io vercel.app web.app wordpress.com"""

_IP_ADDRESS_PATTERN = r"^(\d+(\.\d+){3}|\[.*\])$"


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a Public Suffix List file into a ``rule`` column, skipping comments and blank lines."""
    first_tokens = spark.read.text(path).select(
        F.regexp_extract("value", r"\S+", 0).alias("rule")
    )
    return first_tokens.where("rule != '' AND NOT startswith(rule, '//')")


def common_rules(spark: SparkSession) -> DataFrame:
    """Return an approximation of the most common rules, for use when no list is available."""
    country_rules = map(".".join, product(_SECOND_LABELS.split(), _COUNTRIES.split()))
    rule_array = F.split(F.lit(" ".join([*country_rules, *_OTHER_RULES.split()])), " ")
    return spark.range(0, 1, 1, 1).select(F.explode(rule_array).alias("rule"))


def with_domains(sites: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` of the normalized host in ``site``.

    Input rows must be distinct. A host that is itself a public suffix is its own domain, as is an
    IP address, which gets an empty suffix. Labels are compared literally, so a Punycode host only
    matches a Punycode rule.
    """
    rules = common_rules(sites.sparkSession) if rules is None else rules
    parsed_rules = rules.select(
        F.regexp_replace(lower_ascii("rule"), r"^(\*\.|!)", "").alias("tail"),
        F.col("rule").startswith("*.").alias("is_wildcard"),
        F.col("rule").startswith("!").alias("is_exception"),
    )
    rule_lookup = Lookup.of(parsed_rules, "tail")
    max_depth = rule_lookup.table.agg(F.max(_label_count("tail"))).first()[0] or 1

    depths = F.sequence(F.lit(1), F.least(_label_count("site"), F.lit(max_depth)))
    candidates = sites.withColumn("depth", F.explode(depths)).withColumn(
        "tail", _last_labels("depth")
    )
    suffix_depth = F.expr("""CASE WHEN is_exception THEN depth - 1
                WHEN NOT is_wildcard THEN depth
                WHEN is_wildcard AND tail != site THEN depth + 1
                ELSE 1 END AS labels""")
    best_depth = F.max(F.struct(F.col("is_exception").eqNullSafe(True), suffix_depth))[
        "labels"
    ]
    matched = (
        rule_lookup.onto(candidates, "site")
        .groupBy(*sites.columns)
        .agg(best_depth.alias("labels"))
    )
    is_hostname = ~F.col("site").rlike(_IP_ADDRESS_PATTERN)
    return matched.select(
        *sites.columns,
        F.when(is_hostname, _last_labels("labels + 1"))
        .otherwise(F.col("site"))
        .alias("domain"),
        F.when(is_hostname, _last_labels("labels")).otherwise("").alias("suffix"),
    )


def _label_count(col_name: str) -> Column:
    return F.regexp_count(col_name, F.lit(r"\.")) + 1


def _last_labels(count_expr: str) -> Column:
    return F.expr(f"substring_index(site, '.', -({count_expr}))")
