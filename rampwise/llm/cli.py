"""CLI for corpus preparation. Tables are stored as Parquet, and commands never overwrite existing output."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rampwise.errors import InputError, require_columns
from rampwise.llm import bpe, quality, toxicity
from rampwise.llm.crf import ChainCrf
from rampwise.llm.decontamination import WINDOW_WORDS, drop_contaminated, remove_spans
from rampwise.llm.fingerprints import SAMPLES, compute_fingerprints
from rampwise.llm.fixity import MerkleTrees, audit_against_trees, audit_replicas
from rampwise.llm.licenses import scan_licenses
from rampwise.llm.minhash import MinHash, drop_near_duplicates
from rampwise.llm.sharding import write_shards
from rampwise.llm.token_files import SEQUENCE_LENGTH, write_token_files
from rampwise.llm.warc import hash_records
from rampwise.session import start_session
from rampwise.storage import exists, scratch_scope

# argparse options for the commands below, keyed by parameter name.
ARGUMENTS = {
    "documents": {"help": "table with doc_id and text"},
    "labels": {
        "help": "table with doc_id and the 0/1 label, quality or toxic, of a random sample"
    },
    "benchmark": {"help": "table with item_id and text"},
    "files": {"help": "table with doc_id, path and text"},
    "archives": {"help": "folder of WARC archives"},
    "primary": {
        "help": "folder of the archives to compare with, or of their trees as seal stored them"
    },
    "model": {"help": "file that the matching train command wrote"},
    "ranks": {"help": "file of byte-pair merge ranks"},
    "tokenizer": {"help": "JSON file of the tokenizers library"},
    "end_id": {"type": int, "help": "the token id that follows each document"},
    "shards": {"type": int, "help": "number of shards"},
    "output": {"help": "path that does not exist yet"},
    "threshold": {
        "type": float,
        "help": "score or similarity at which the decision turns (default: %(default)s)",
    },
    "words": {
        "type": int,
        "help": "consecutive benchmark words that make a leak (default: %(default)s)",
    },
    "spans": {
        "action": "store_true",
        "help": "cut the passages out instead of dropping their documents",
    },
    "samples": {"type": int, "help": "samples per fingerprint (default: %(default)s)"},
    "length": {"type": int, "help": "token ids per sequence (default: %(default)s)"},
}


def _table(
    spark: SparkSession, path: str, columns: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    if not exists(spark, path):
        raise InputError(f"{path} is absent")
    df = spark.read.parquet(path)
    require_columns(path, df.columns, *columns)
    return df


def _train_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """learn the toxicity classifier and save it"""
    labels_df = _table(spark, labels, ["doc_id", "toxic"])
    toxicity.train_from_labels(_table(spark, documents), labels_df).save(spark, output)


def _drop_toxic(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = toxicity.TOXICITY_THRESHOLD,
) -> None:
    """write the documents that a saved toxicity classifier lets pass"""
    classifier = toxicity.ToxicityModel.load(spark, model)
    toxicity.drop_toxic(_table(spark, documents), classifier, threshold).write.parquet(
        output
    )


def _train_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """learn the quality classifier and save it"""
    quality.train_quality(
        _table(spark, documents), _table(spark, labels, ["doc_id", "quality"])
    ).save(spark, output)


def _drop_poor(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = quality.QUALITY_THRESHOLD,
) -> None:
    """write the documents that a saved quality classifier lets pass"""
    quality.drop_low_quality(
        _table(spark, documents), ChainCrf.load(spark, model), threshold
    ).write.parquet(output)


def _deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = MinHash.threshold,
) -> None:
    """write one document of each group of near duplicates"""
    drop_near_duplicates(_table(spark, documents), MinHash(threshold)).write.parquet(
        output
    )


def _decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    words: int = WINDOW_WORDS,
    spans: bool = False,
) -> None:
    """write the corpus without the passages of a benchmark"""
    decontaminate = remove_spans if spans else drop_contaminated
    decontaminate(
        _table(spark, documents), _table(spark, benchmark, ["item_id", "text"]), words
    ).write.parquet(output)


def _fingerprint(
    spark: SparkSession, documents: str, output: str, samples: int = SAMPLES
) -> None:
    """write each document's fingerprint"""
    compute_fingerprints(_table(spark, documents), samples=samples).write.parquet(
        output
    )


def _licenses(spark: SparkSession, files: str, output: str) -> None:
    """write the own or inherited licence of each file of a tree"""
    scan_licenses(_table(spark, files, ["doc_id", "path", "text"])).write.parquet(
        output
    )


def _encode(spark: SparkSession, documents: str, ranks: str, output: str) -> None:
    """write the documents with byte-pair token ids in place of their texts"""
    bpe.encode(_table(spark, documents), ranks).drop("text").write.parquet(output)


def _pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    length: int = SEQUENCE_LENGTH,
) -> None:
    """write Arrow files of equal-length token sequences"""
    write_token_files(_table(spark, documents), output, tokenizer, end_id, length)


def _shard(spark: SparkSession, documents: str, shards: int, output: str) -> None:
    """write the documents in shards of near equal bytes, tokens and rows"""
    write_shards(_table(spark, documents), output, shards)


def _seal(spark: SparkSession, archives: str, output: str) -> None:
    """store the Merkle trees of archives, for later audits"""
    MerkleTrees.build(hash_records(spark, archives)).save(output)


def _audit(spark: SparkSession, primary: str, archives: str, output: str) -> None:
    """write the records in which archives differ from a replica or from stored trees; fail if there are any"""
    audit = (
        audit_against_trees
        if MerkleTrees.are_saved_in(spark, primary)
        else audit_replicas
    )
    differences = audit(spark, primary, archives)
    differences.write.parquet(output)
    if count := differences.count():
        raise InputError(f"records that differ: {count}; see {output}")


COMMANDS: dict[str, Callable[..., None]] = {
    "train-toxicity": _train_toxicity,
    "drop-toxic": _drop_toxic,
    "train-quality": _train_quality,
    "drop-poor": _drop_poor,
    "deduplicate": _deduplicate,
    "decontaminate": _decontaminate,
    "fingerprint": _fingerprint,
    "licenses": _licenses,
    "encode": _encode,
    "pack": _pack,
    "shard": _shard,
    "seal": _seal,
    "audit": _audit,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build a subcommand from each command function's signature. Parameters with defaults become optional flags."""
    parser = argparse.ArgumentParser(
        prog="rampwise.llm", description="Corpus preparation on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8] (default: that of spark-submit)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
            else:
                subparser.add_argument(
                    f"--{parameter.name}",
                    default=parameter.default,
                    **ARGUMENTS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid input, exit with an error message instead of a stack trace."""
    arguments = vars(_build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    spark = start_session(arguments.pop("master"))
    try:
        if exists(spark, arguments["output"]):
            raise InputError(f"{arguments['output']} exists; name a new output")
        with scratch_scope(spark):
            command(spark, **arguments)
    except InputError as error:
        sys.exit(f"rampwise.llm: {error}")
