"""The operators applied to the tables of a corpus folder, each with its result in digest form.

Every function takes (spark, folder of Parquet tables) and covers the whole table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm import personal_data, toxicity
from flightrisk.llm.bpe import bpe_functions
from flightrisk.llm.chats import as_trees, format_conversations, parse_conversations
from flightrisk.llm.clusters import cluster_vectors
from flightrisk.llm.contamination import contamination
from flightrisk.llm.language_id import learn_profiles
from flightrisk.llm.nearest import nearest_neighbours
from flightrisk.llm.prefix_trie import prefix_trie
from flightrisk.llm.scratch import Scratch
from flightrisk.llm.token_files import read_token_files, write_token_files
from flightrisk.llm.web_archives import read_archives, write_archives

END_OF_DOCUMENT = 2
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the third of all documents from which the classifiers don't learn."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), profiles.predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from labels of two thirds of them."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in token files just written and read back."""
    files = Scratch(spark, "token-files").path("corpus")
    write_token_files(table(spark, folder, "documents"), tokenizer_file(), files, END_OF_DOCUMENT)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text they decode to."""
    encode, decode = bpe_functions(spark, tokenizer_file())
    ids = table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size and digest of each page in WARC files just written and read back.

    A revisit has no payload of its own; its figures are those of the record it refers to.
    """
    scratch = Scratch(spark, "archives")
    write_archives(table(spark, folder, "pages"), scratch.path("warc"))
    page = lambda column: F.regexp_extract(column, "^<urn:page:(.*)>$", 1)
    records = scratch.keep(read_archives(spark, scratch.path("warc")).select(
        page("record_id").alias("page"), "record_type", page("refers_to").alias("refers_to"),
        F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")), "records")
    originals = records.where("record_type = 'response'").select(
        F.col("page").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    revisits = records.where("record_type = 'revisit'").join(originals.dropDuplicates(["refers_to"]), "refers_to").select(
        "page", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    return (records.where("record_type = 'response'")
            .select("page", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("string").alias("refers_to"))
            .union(revisits).select(F.expr("try_cast(page as long)").alias("page_id"), "payload_bytes", "payload_digest",
                                    "record_type", F.expr("try_cast(refers_to as long)").alias("refers_to")))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation (conv_id, turn, role, text), read back from its formatted text."""
    scratch = Scratch(conversations.sparkSession, "conversations")
    stored = scratch.keep(format_conversations(as_trees(conversations)), "formatted")
    read = parse_conversations(stored.withColumn("leaf", F.struct("leaf", F.length("formatted").alias("chars"))))
    learned = F.array_join("learned", "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("leaf.chars").cast("long").alias("formatted_chars"))


IDS_IN_A_PIECE = 4096


def _digests_of_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the joined pieces of each node; the rows of a node follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, piece in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == node:
                digest.update(b"," + piece.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(piece.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, with a digest of the ids that end there.

    The ids are joined in pieces of bounded length, so that any number may end at one node.
    """
    trie = prefix_trie(conversations)
    pieces = trie.endings.groupBy("node", F.floor(F.col("conv_id") / IDS_IN_A_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids")
            .mapInPandas(_digests_of_ids, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))
    return trie.nodes.join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the vectors, after ten rounds, with a digest of each centroid."""
    found = cluster_vectors(table(spark, folder, "embeddings"), k=8, rounds=10)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items concerned."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places (kind:start:stop) of the personal data in each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.personal_data(docs, personal_data.train(docs))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["stop"].cast("string")))

    def places(kinds: tuple[str, ...]) -> Column:
        return F.array_join(F.concat(*map(named, kinds)), ",")

    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
                        F.sha2(places(personal_data.BASE_KINDS), 256).alias("base_sha256"),
                        places(personal_data.KINDS).alias("spans"))
