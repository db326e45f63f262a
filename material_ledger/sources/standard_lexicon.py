"""Default Dutch lexicon for sources that have no vocabulary and alias tables yet."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from material_ledger.sources.tables import Tables

# Canonical Dutch material names.
MATERIALS = (
    "acetaat",
    "acryl",
    "alpaca",
    "angora",
    "bamboe",
    "canvas",
    "dons",
    "edelsteen",
    "eendenveren",
    "elastaan",
    "glas",
    "halfedelsteen",
    "hennep",
    "ijzer",
    "imitatiebont",
    "imitatiesuede",
    "jute",
    "kapok",
    "kasjmier",
    "katoen",
    "kokosvezel",
    "kristal",
    "kurk",
    "leer",
    "linnen",
    "lyocell",
    "messing",
    "metaal",
    "metaaldraad",
    "microleer",
    "imitatieleer",
    "mohair",
    "neopreen",
    "palmbladeren",
    "papier",
    "parel",
    "polyacryl",
    "polyamide",
    "polyester",
    "polyethyleen",
    "polylactide",
    "polyolefins",
    "polypropyleen",
    "polyurethaan",
    "pvc",
    "ramie",
    "riet",
    "rubber",
    "rvs",
    "siliconen",
    "staal",
    "sterling zilver",
    "stro",
    "suede",
    "viscose",
    "wol",
    "zijde",
    "zink",
    "koper",
    "polycarbonaat",
    "titanium",
)

# Maps Dutch variants, trade names, abbreviations and English names to their canonical name.
ALIASES = {
    "leer": "leer",
    "polycarbonaat": "polycarbonaat",
    "staal": "staal",
    "metaal": "metaal",
    "koper": "koper",
    "nubuck": "leer",
    "merinowol": "wol",
    "schapensleer": "leer",
    "schaapsleer": "leer",
    "schapenleer": "leer",
    "buffelleer": "leer",
    "koeienleer": "leer",
    "rundleer": "leer",
    "runderleer": "leer",
    "coated leer": "leer",
    "elastan": "elastaan",
    "elasthaan": "elastaan",
    "elasthan": "elastaan",
    "nylon": "polyamide",
    "tencel": "lyocell",
    "lycra": "elastaan",
    "spandex": "elastaan",
    "modal": "viscose",
    "pu": "polyurethaan",
    "tpu": "polyurethaan",
    "cotton": "katoen",
    "rayon": "viscose",
    "bamboo": "bamboe",
    "cashmere": "kasjmier",
    "vinyl": "pvc",
    "wool": "wol",
    "silk": "zijde",
    "linen": "linnen",
    "leather": "leer",
    "glass": "glas",
    "iron": "ijzer",
    "cork": "kurk",
    "hemp": "hennep",
    "paper": "papier",
    "pearl": "parel",
    "copper": "koper",
    "rubber": "rubber",
    "steel": "staal",
    "brass": "messing",
    "down": "dons",
    "jute": "jute",
    "canvas": "canvas",
    "suede": "suede",
    "velvet": "fluweel",
    "acrylic": "acryl",
    "polyester": "polyester",
    "polyamide": "polyamide",
    "polyurethane": "polyurethaan",
    "polypropylene": "polypropyleen",
    "polyethylene": "polyethyleen",
}


def with_standard_lexicon(spark: SparkSession, tables: Tables) -> Tables:
    """Return a copy of ``tables`` that uses the standard vocabulary and aliases."""
    aliases = pa.table({"alias": list(ALIASES), "material": list(ALIASES.values())})
    return tables.replacing(
        material_vocabulary=spark.createDataFrame(pa.table({"material": MATERIALS})),
        material_aliases=spark.createDataFrame(aliases),
    )
