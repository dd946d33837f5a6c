"""From raw documents to a tokenised training mix, in stages that each write a table.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes
each result as Parquet in the session's shared folder and gives it to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import language, mixing, pieces, secrets, simhash
from tickbars.llm.common import stored, word_count
from tickbars.sources.tables import new_output_dir, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language the labelled documents teach."""
    model = language.fit(docs)
    return language.identify(docs.select(*COLUMNS), model).where("not rejected").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, if any has an id."""
    unnamed, content = F.col("doc_id").isNull().alias("unnamed"), F.xxhash64(*COLUMNS).alias("content")
    own = F.struct(unnamed, F.coalesce("doc_id", F.lit(0)).alias("id"), content)
    keyed = docs.select(*COLUMNS, own.alias("row_key"))
    groups = simhash.near_duplicates(keyed, key="row_key", shingle=3, max_bits=2)
    kept = stored(groups.where("row_key = component_id").groupBy("row_key").count(), "kept-documents")
    single = keyed.join(kept.where("count = 1"), "row_key", "left_semi")
    # Rows that came in several times have one key; any of them will do.
    repeated = keyed.join(kept.where("count > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace leaked credentials by a mark; documents stay."""
    found = secrets.find_secrets(docs.select(*COLUMNS), new_output_dir(spark, "secret-ledger"))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights, shuffled in shards."""
    mixed = mixing.mix_sources(docs.select(*COLUMNS, word_count(F.col("text")).alias("size")))
    return mixing.mixed_rows(mixed).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document in the mix."""
    loaded = pieces.Pieces.load(pieces.model_path())
    encoded = pieces.encode_texts(docs.select("doc_id", "source", "text"), loaded)
    return encoded.select("doc_id", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
