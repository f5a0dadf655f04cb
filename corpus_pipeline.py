"""Convert raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes
``(spark, docs, data_dir)``, and all but the last preserve the input columns. Each result is
written to the shared checkpoint directory as Parquet and read back, so losing an executor
requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.decontamination import remove_contaminated
from tallydock.llm.language import fit_language_model
from tallydock.llm.minhash import remove_near_duplicates
from tallydock.llm.packing import tokenize_into_pieces, pack_pieces
from tallydock.llm.queries import default_tokenizer, read_table
from tallydock.llm.substrings import remove_repeats
from tallydock.session import build_session
from tallydock.sources.folders import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in unknown languages.

    Texts that are null or contain no letters are dropped. A null ``lang`` or id does not exclude
    a document, and ``lang`` is not modified. Duplicate rows are kept or dropped together.
    """
    return fit_language_model(docs).remove_rejected(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Rows that share an id are deduplicated to one. Rows with a null id or no words are all kept.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and update ``n_chars``.

    Every row is kept, even if all its words are removed. Rows with a null id or text are unchanged.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are verbatim benchmark text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize every row and pack its pieces into sequences of 2048 tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, token_ids``. A null or
    empty text yields a single one-token piece. Rows with a null or duplicate id are also packed.
    """
    packed_df = pack_pieces(tokenize_into_pieces(docs, default_tokenizer()))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. An empty table gives an empty result."""
    docs = read_table(spark, data_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        # Each stage reads only the previous output, so alternate between two staging directories.
        for (_, stage), spool in zip(
            cleaning_stages, cycle([workspace.spool(), workspace.spool()])
        ):
            docs = spool.hold(stage(spark, docs, data_dir))
        return workspace.keep(packing_stage(spark, docs, data_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
