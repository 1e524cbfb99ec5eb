"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns. Each result is materialized as Parquet, so no stage is computed
twice and losing an executor only reruns that executor's tasks.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.llm.decontamination import decontaminate
from shiftlake.llm.jaccard import drop_near_duplicates
from shiftlake.llm.language import identify_language, train_language_model
from shiftlake.llm.packing import pack_documents
from shiftlake.llm.queries import EOS_TOKEN_ID, default_tokenizer_path, read_table
from shiftlake.llm.rows import unique_column_name
from shiftlake.llm.secret_scan import frequent_identifiers, scan_secrets
from shiftlake.runtime import scratch_tables, unique_path
from shiftlake.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the corpus labels.

    Drops texts that are null, empty, contain no letters or have no dominant language. A null
    ``lang`` only excludes a row from training. If there are no labels, any text containing a
    letter is kept. Duplicate rows get the same result.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        identify_language(F.col("text"), model)["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% Jaccard similarity on 5-word shingles.

    Keeps the lowest id in each group, and all texts without words. Rows with a null id are dropped,
    and only one row is kept per id.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` passage. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Other rows are unchanged."""
    temp_col = unique_column_name(docs, "redacted")
    scan = scan_secrets(F.col("text"), frequent_identifiers(docs))
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(temp_col), "n_chars")
    return (
        docs.withColumn(temp_col, scan["redacted"]).withColumns(updates).drop(temp_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences, each with its source ``doc_ids``.

    A null or empty text contributes only the EOS token.
    """
    sequences = pack_documents(docs, default_tokenizer_path(), EOS_TOKEN_ID)
    return sequences.withColumn("doc_ids", F.array_distinct("pieces.doc_id"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed sequences.

    Sequences are written to ``output``, a new directory that defaults to a path under
    ``spark.checkpoint.dir``. Intermediate tables are deleted at the end. Empty input produces no
    sequences.
    """
    output = output or unique_path(spark, "sequences")
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    print(run(build_session(), options.tables, options.output).count(), "sequences")
