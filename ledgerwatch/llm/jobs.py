"""The corpus operators applied to a folder of tables: each job takes ``(spark, tables_dir)``,
works on all of ``documents`` and returns one row for each document.

Vocabulary files are found in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (
    bpe, exact_dedup, language_id, license_scan, merkle, mixing, personal_data, phrases, secret_scan, simhash, suffix_dedup,
    token_files, vector_codes,
)
from ledgerwatch.llm.tables import read_documents
from ledgerwatch.sources.tables import stored, table_path


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside, and which row stays."""
    return exact_dedup.exact_groups(read_documents(spark, tables_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat in the corpus."""
    left = suffix_dedup.remove_repeats(read_documents(spark, tables_dir), width=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are the text of a known licence, in any form."""
    return license_scan.match_licenses(read_documents(spark, tables_dir), license_scan.known_licenses(spark))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to compare
    encoders across versions without keeping the ids."""
    encoded = bpe.encode_documents(read_documents(spark, tables_dir), vocabulary_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of what the fixed patterns find, and all
    spans (kind:start:end) including those that the learned model adds."""
    docs = read_documents(spark, tables_dir)
    found = secret_scan.scan_documents(docs, secret_scan.learn_model(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"), F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of near copies it is in."""
    found = simhash.near_duplicates(read_documents(spark, tables_dir), words=3, radius=2)
    return found.select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the labels is held out from
    learning, to measure accuracy on."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang", language_id.held_out().alias("held_out"))
    profiles = language_id.learn_profiles(docs.filter(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", profiles.column(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3, repeating."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                                   (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints respond to edits: each document is compared with a copy whose last
    quarter is replaced by the start of the next document, and with that next document."""
    trees = merkle.fingerprint_documents(read_documents(spark, tables_dir))
    pairs = merkle.with_next(trees, ["text", "leaves"])
    n = F.char_length("text")
    changed = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - changed), F.substr("next.text", F.lit(1), changed))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "leaves",
                         F.col("next.leaves").alias("next_leaves"), edited.alias("edited"))
    pairs = pairs.withColumn("edited_leaves", merkle.leaves(F.col("edited")))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        merkle.root(F.col("edited_leaves")).alias("edited_fingerprint"),
                        merkle.likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
                        merkle.likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list every document as read back from them: its
    place in the token stream, its length and a checksum of its ids."""
    manifest = token_files.write_token_files(read_documents(spark, tables_dir), vocabulary_file("byte_bpe_50k.json"),
                                             end_id=2)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is written openly, and all
    spans (kind:start:end) including those in disguise."""
    found = personal_data.scan_documents(read_documents(spark, tables_dir))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: ~s["disguised"])

    def of_kind(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(of_kind, personal_data.KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every embedding, what it loses, and what all of a label's lose."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    vectors = vectors.filter(vector_codes.usable("embedding"))
    books = vector_codes.learn_codebooks(vectors, "vec_id", "embedding", parts=4, entries=256, rounds=4)
    codes = stored(vector_codes.encode(vectors, "embedding", books).drop("embedding"), "vector-codes")
    # Stored too: labels are joined by broadcast if they are few, else split where one is hot.
    labels = stored(codes.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, codes["label"].eqNullSafe(labels["label"]), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two- and three-word phrases of each language whose words stick together most."""
    return phrases.collocations(read_documents(spark, tables_dir), least=10, inside_percent=50, top=2000)
