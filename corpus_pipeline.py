"""Build token files from raw documents: filter toxic text, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. Edge-case rows are handled
as in ``kithmart.llm``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithmart.llm import recipe
from kithmart.llm.corpus import read_table
from kithmart.llm.decontamination import drop_contaminated
from kithmart.llm.mixing import mix_sources
from kithmart.llm.runtime import write_and_reload
from kithmart.llm.simhash import drop_near_duplicates
from kithmart.llm.token_files import (
    read_token_files,
    compute_token_checksums,
    write_token_files,
)
from kithmart.llm.toxicity import drop_toxic, fit_toxicity
from kithmart.session import build_session, create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it rejects."""
    return drop_toxic(
        docs, fit_toxicity(docs, recipe.read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight and return them in mix order, each appearing zero, one or two times."""
    return mix_sources(
        docs, recipe.SOURCE_WEIGHTS, recipe.BUDGET_RATIO, recipe.MAX_EPOCHS
    ).whole_documents(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write documents in order to token files (temporary by default) and return their positions and checksums."""
    path = path or (create_scratch_folder(spark, "tokens") / "files").path
    write_token_files(
        docs, path, recipe.get_tokenizer_path(), recipe.END_ID, as_stored=True
    )
    return compute_token_checksums(read_token_files(spark, path))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>``, and the token files to
    ``<output_dir>/token_files``. ``output_dir`` defaults to a temporary directory.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus").path
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if stage_fn is encode_tokens:
            stage_fn = partial(encode_tokens, path=f"{output_dir}/token_files")
        with scratch_scope():
            docs = write_and_reload(
                stage_fn(spark, docs, sf_dir), f"{output_dir}/{stage_name}"
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the stages' results and the token files"
    )
    args = parser.parse_args()
    encoded = run(build_session(), args.data_dir, args.output_dir)
    encoded.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
