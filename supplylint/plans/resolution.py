"""Partner name resolution across submissions.

The same partner is written many ways: case and spacing, accents (``Müller``,
``Muller``), transliterations (``Mueller``, ``ß``/``ss``), legal suffixes (``GmbH``,
``Inc.``), punctuation, word order and small vowel slips.  Each distinct name is
reduced to match keys:

* ``name``: folded (case, white space), accents and ligatures spelt in ASCII,
  punctuation removed, trailing legal-form words dropped;
* ``spelling``: that name with German-style vowel spellings folded (``ue`` as
  ``u``, ``oe`` as ``o``, ``ae`` as ``a``) and doubled letters collapsed, so
  ``Mueller``, ``Müller`` and ``Muller`` meet;
* ``sorted``: the spelling key's words in sorted order, for word order.

Names sharing any key are linked, and connected components of that graph (names and
keys as vertices, computed by label propagation) are the consolidated partners.  No
pairs of names are ever compared or listed: each name contributes three edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..operators.context import Workbooks
from ..operators.graphs import connected_components
from ..session import ensure_checkpoint_dir

# Accented Latin letters and the plain letter each is folded to, in matching order.
ACCENTED = "àáâãäåāăąçćĉċčďèéêëēĕėęěĝğġģĥìíîïĩīĭįıĵķĺļľŀñńņňòóôõöōŏőŕŗřśŝşšţťùúûüũūŭůűųŵýÿŷźżž"
PLAIN = "aaaaaaaaacccccdeeeeeeeeegggghiiiiiiiiijkllllnnnnoooooooorrrssssttuuuuuuuuuuwyyyzzz"
# Letters written as two ASCII letters.
LIGATURES = (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("þ", "th"), ("đ", "d"), ("ł", "l"), ("ð", "d"))
# Legal-form words dropped from the end of a name.
LEGAL_FORMS = (
    "inc", "incorporated", "llc", "ltd", "limited", "co", "company", "corp", "corporation",
    "gmbh", "ag", "kg", "sa", "sas", "sarl", "srl", "spa", "bv", "nv", "plc", "pty", "oy",
    "ab", "as", "a s", "kk", "pte", "lp", "llp", "sro", "kft", "sp", "z", "oo", "sl", "group",
    "holding", "holdings",
)


def fold_name(name: Column) -> Column:
    """The ``name`` match key described above; NULL for a blank name, and the name
    itself when nothing else is left."""
    s = V.name_key(name)
    s = F.translate(s, ACCENTED, PLAIN)
    for a, b in LIGATURES:
        s = F.replace(s, F.lit(a), F.lit(b))
    s = F.trim(F.regexp_replace(F.replace(s, F.lit("."), F.lit("")), r"[^\p{L}\p{M}\p{N}]+", " "))
    legal = "|".join(LEGAL_FORMS)
    s = F.trim(F.regexp_replace(s, f"(\\s+({legal}))+$", ""))
    return F.when(s != F.lit(""), s).otherwise(V.name_key(name))


def spelling(key: Column) -> Column:
    """A key with ue, oe and ae spelt as one vowel and doubled letters collapsed.
    Digits stay as they are: numbers tell partners apart."""
    s = F.regexp_replace(key, "([uoa])e", "$1")
    return F.regexp_replace(s, "([^0-9])\\1+", "$1")


def sorted_words(key: Column) -> Column:
    return F.array_join(F.array_sort(F.split(key, " ")), " ")


def name_identities(names: DataFrame) -> DataFrame:
    """For each distinct raw name, its consolidated partner identity: the least
    folded name of its component."""
    keyed = names.select("partner_name", fold_name(F.col("partner_name")).alias("k")).where(
        F.col("k").isNotNull()
    ).distinct()
    edges = keyed.select(
        F.concat(F.lit("n:"), "k").alias("a"),
        F.explode(
            F.array_compact(
                F.array(
                    F.concat(F.lit("s:"), spelling(F.col("k"))),
                    F.concat(F.lit("w:"), sorted_words(spelling(F.col("k")))),
                )
            )
        ).alias("b"),
    )
    labels = connected_components(edges)
    names_in = labels.where(F.col("v").startswith("n:")).select(
        F.expr("substring(v, 3)").alias("k"), "label"
    )
    ident = names_in.groupBy("label").agg(F.min("k").alias("partner_id"))
    return keyed.join(names_in, "k").join(ident, "label").select("partner_name", "k", "partner_id")


def partner_name_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Every partners row with its consolidated partner identity, matched over the
    partner names of the partners, sourcing and sites sheets of all submissions."""
    ensure_checkpoint_dir(spark)
    wb = Workbooks(spark, base)
    names = (
        wb.table("partners").select("partner_name")
        .unionByName(wb.table("sourcing").select("partner_name"))
        .unionByName(wb.table("sites").select("partner_name"))
        .where(F.col("partner_name").isNotNull())
        .distinct()
    )
    ident = name_identities(names)
    return (
        wb.rows("partners")
        .join(ident, "partner_name", "left")
        .select(
            "submission_id",
            "file_id",
            "row_no",
            "partner_name",
            F.col("k").alias("folded_name"),
            "partner_id",
        )
    )
