"""Licence texts among documents, by the digest of their canonical form.

Case, punctuation, white space, copyright lines and the spellings that licence lists treat as
equal are normalised in both the documents and the known licences, and the digests of the
entire texts are joined. A document that holds more than the licence does not match.

``license_texts`` holds the texts of common licences, named by SPDX identifier; a licence in use
with several titles or wordings has a numbered file for each (``MIT_2.txt``). Other tables can be passed.

Missing and empty texts match nothing. A document that equals several known licences gets the
first licence id in order. Repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import whole_text
from ledgerwatch.sources.tables import stored

#: Spellings that do not change a licence, and the form they are given.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisation": "capitalization", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "copyright holder": "copyright owner", "emphasised": "emphasized", "favour": "favor", "fulfill": "fulfil",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "maximise": "maximize", "merchantibility": "merchantability", "modelled": "modeled",
    "modelling": "modeling", "noncommercial": "non commercial", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "per cent": "percent", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling",
    "sub license": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
    "http://": "https://", "&": "and",
}

# A line that names an owner or a year; running text may also begin a line with "copyright".
_COPYRIGHT_LINE = r"(?m)^[^a-z0-9\n]*(copyright *(\(c\)|©|:|by |[0-9]{4})|\(c\)|©|all rights reserved\W*$)[^\n]*$"


def canonical(text: Column) -> Column:
    """The canonical form of a text: lower-case words, one space apart."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    for other in ("http://", "&"):
        text = F.replace(text, F.lit(other), F.lit(f" {SPELLINGS[other]} "))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for other, form in SPELLINGS.items():
        if other not in ("http://", "&"):
            text = F.replace(text, F.lit(other), F.lit(form))
    return text


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences that come with the library."""
    texts = sorted(files("ledgerwatch.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    rows = [(f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in texts]
    return spark.createDataFrame(rows, "license_id string, text string")


def match_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id``, ``license_id`` (null where nothing matches) and ``digest`` of every document.

    ``licenses`` has the columns ``license_id`` and ``text``.
    """
    form = canonical(whole_text())
    known = licenses.select("license_id", form.alias("form")).filter("form != ''")
    known = stored(known.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license_id").alias("license_id")), "licenses")
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(form, 256).alias("digest"))
    return digests.join(known, "digest", "left").select("doc_id", "license_id", "digest")
