"""Jobs over the tables of one folder, each returning a DataFrame.

Every job reads its whole table, applies one operator and returns identifiers with
the operator's decisions; the operators themselves return texts, spans and places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import cover, infill, language, mixing, nearest, page_text, passages, phrases, pieces, secrets, sharding, simhash, toxicity
from tickbars.llm.common import stored, word_count
from tickbars.sources.tables import new_output_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """A reproducible shuffle of all documents into shards whose row counts differ by one at most."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shard_rows(stored(documents, "sizes"), shards, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(stored(documents, "word-counts"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("copies")).alias("taken"),
        "copies",
    )


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Spans of leaked credentials in every document, counted by kind.

    With a ``ledger`` that is kept, only texts that are new to it are scanned.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(documents, ledger or new_output_dir(spark, "secret-ledger"))

    def count(rule: str):
        return F.size(F.filter("secrets", lambda s: s["rule"] == rule)).cast("long")

    spans = F.array_join(
        F.transform("secrets", lambda s: F.concat_ws(":", s["rule"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash of three-word shingles, two bits apart."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.fit(documents.where("not held_out"))
    return language.identify(documents.select("doc_id", "held_out", "text"), model).drop("text")


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    loaded = pieces.Pieces.load(pieces.model_path(model))
    encoded = pieces.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), loaded)
    decoded = pieces.decode_texts(encoded.drop("text"), loaded)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding, among all embeddings."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return cover.near_duplicates(_table(spark, tables_dir, "embeddings"), cosine=0.9)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page without menus, adverts, comments and other boilerplate."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another, small changes included."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"), least=50, similarity=0.8)


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the text rebuilt from that, as digests."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    made = infill.restore_texts(infill.fill_in_middle(documents).drop("text"))
    return made.select(
        "doc_id",
        "infill.n",
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2(F.col("infill.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words per language whose words belong together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = toxicity.fit(documents.where("not held_out"), _table(spark, tables_dir, "labels"))
    scored = toxicity.score_texts(documents.select("doc_id", "held_out", "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
