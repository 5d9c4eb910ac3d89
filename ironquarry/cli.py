"""Build, publish and audit a corpus of mainframe source code."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ironquarry.functions.languages import (
    ARCHIVE_EXTENSIONS,
    DEFAULT_LANGUAGES,
    REPO_EXTENSIONS,
)
from ironquarry.functions.licenses import LicensePolicy
from ironquarry.functions.tokens import WORDS, MergeTokenizer
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, Gate
from ironquarry.operators.uploads import OK, read_jsonl
from ironquarry.plans import publish as publishing
from ironquarry.plans import upkeep
from ironquarry.plans.build import build_corpus, export_language_splits
from ironquarry.plans.resume import ResumableBuild, build_units
from ironquarry.queries.catalog import QUERIES
from ironquarry.session import create_session
from ironquarry.sources import catalog, jsonl, tables
from ironquarry.sources.blob_store import BlobFolder, BlobStore
from ironquarry.sources.dataset import write_published
from ironquarry.sources.keyed_store import KeyedStore
from ironquarry.sources.shards import ShardWriter
from ironquarry.sources.tables import (
    DEFAULT_REPO_RULES,
    PAYLOAD_KEYS,
    Archive,
    RepoRules,
    Tables,
)
from ironquarry.streaming import totals
from ironquarry.streaming.arrivals import run_available_now, read_input_stream
from ironquarry.streaming.ingest import stream_archive_ingest, stream_repo_ingest
from ironquarry.streaming.publish import stream_publish_lines
from ironquarry.streaming.stores import stream_into_store

Arguments = argparse.Namespace

_TABLES_HELP = "folder of the input tables, or table:NAMESPACE"
_DATASET_HELP = "folder of the dataset, or table:NAME"

# The table whose rows each streaming job waits for.
_STREAM_SOURCE_TABLES = {
    "archive-ingest": "archive_meta",
    "daily-counts": "archive_meta",
    "repo-ingest": "repo_contents",
    "dedup-winners": "repo_files",
    "publish-lines": "upload_lines",
    "store-blobs": "archive_blobs",
    "store-contents": "repo_contents",
}


def _build_quality_gate(spark: SparkSession, args: Arguments) -> Gate:
    if args.tokenizer:
        tokenizer = tables.read_tokenizer(spark, args.tokenizer)
    elif args.merges:
        tokenizer = MergeTokenizer(spark.read.parquet(args.merges))
    elif args.words:
        tokenizer = WORDS
    else:
        raise ValueError("say how to count tokens: --tokenizer, --merges or --words")
    return Gate(args.min_lines, args.max_lines, args.max_tokens, tokenizer=tokenizer)


def _build_repo_rules(args: Arguments) -> RepoRules:
    extensions = REPO_EXTENSIONS | dict(args.repo_suffixes)
    return RepoRules(extensions, args.max_bytes, args.content_encoding, args.charset)


def _build_tables(spark: SparkSession, args: Arguments) -> Tables:
    return Tables(spark, args.tables, args.format, dict(args.table))


def _build_shard_writer(args: Arguments) -> ShardWriter | None:
    if args.shard_bytes is not None:
        return ShardWriter(args.shard_bytes, args.languages, args.compression or "none")
    if args.compression:
        raise ValueError("--compression goes with --shard-bytes")
    return None


def _build_blob_store(inputs: Tables, args: Arguments) -> BlobStore:
    return BlobFolder(args.blobs) if args.blobs else inputs.blobs()


def _build_archive(spark: SparkSession, args: Arguments) -> Archive:
    inputs = _build_tables(spark, args)
    if args.listing:
        listing = tables.scan_language_partitions(
            spark, args.listing, args.languages, args.format
        )
    else:
        listing = inputs.read("archive_meta")
    return Archive(
        listing,
        _build_blob_store(inputs, args),
        ARCHIVE_EXTENSIONS | dict(args.extensions),
    )


def _load_license_policy(spark: SparkSession, args: Arguments) -> LicensePolicy:
    if args.permissive_licenses:
        return tables.read_license_policy(spark, args.permissive_licenses)
    return _build_tables(spark, args).license_policy()


def bucket(spark: SparkSession, args: Arguments) -> None:
    """Store the blobs or contents by id, or add the new ones, so that no build shuffles them."""
    stored = _build_tables(spark, args).store_by_key(
        args.name, args.store, args.buckets
    )
    print(
        f"{stored.read(args.name).count():,} rows; use --table {args.name}={args.store}"
    )


def rebucket(spark: SparkSession, args: Arguments) -> None:
    """Merge the files of a store that has grown, and split its buckets, without a shuffle."""
    store = KeyedStore.open(spark, args.store).compact(args.buckets)
    print(
        f"{store.layout.buckets:,} buckets; no longer used: {' '.join(store.unused_folders())}"
    )


def build(spark: SparkSession, args: Arguments) -> None:
    """Build the corpus as JSON Lines, replacing what the output held, or append it to a table."""
    shards = _build_shard_writer(args)
    to_table = catalog.parse_table_name(args.output) is not None
    if bool(shards) + to_table + args.resumable > 1:
        raise ValueError(
            "choose one of --shard-bytes, --resumable and a table as the output"
        )
    archive = _build_archive(spark, args) if args.languages else None
    recipe = {
        "archive": archive,
        "languages": args.languages,
        "gate": _build_quality_gate(spark, args),
    }
    if args.include_repos:
        repos = _build_tables(spark, args).repos(_build_repo_rules(args))
        recipe |= {"repos": repos, "policy": _load_license_policy(spark, args)}
    if args.resumable:
        written = ResumableBuild(spark, args.output).run(build_units(spark, **recipe))
        print(f"units written: {', '.join(written) or 'none'}")
    else:
        write = write_published if to_table else shards or jsonl.write_jsonl
        print(build_corpus(spark, args.output, **recipe, write=write))


def export(spark: SparkSession, args: Arguments) -> None:
    """Write one JSON Lines output per archive language, whatever the files' extensions."""
    archive = _build_archive(spark, args)
    gate = _build_quality_gate(spark, args)
    write = _build_shard_writer(args)
    counts = export_language_splits(
        archive, args.output, args.languages, gate=gate, write=write
    )
    for name, rows in counts.items():
        print(
            f"{name}: {rows:,} rows in {jsonl.language_output_path(args.output, name)}"
        )


def check(spark: SparkSession, args: Arguments) -> None:
    """Show the lines of JSON Lines files that would get them refused."""
    jsonl.require_jsonl_paths(spark, args.paths)
    lines = read_jsonl(jsonl.read_numbered_lines(spark, args.paths))
    bad = lines.where(lines.status != OK).select("file_name", "line_no", "status")
    count = bad.count()
    if count:
        bad.orderBy("file_name", "line_no").show(args.rows, truncate=False)
        raise publishing.UploadRefused(f"{count:,} lines are no records")
    print("all lines are records")


def publish(spark: SparkSession, args: Arguments) -> None:
    """Add JSON Lines files to a dataset, all of them or none."""
    if args.upsert:
        rows = publishing.upsert_published(
            args.dataset, publishing.read_upload(spark, args.paths)
        )
        print(f"{rows:,} rows after the merge")
    elif args.new_only:
        rows = publishing.publish_new_only(
            args.dataset, publishing.read_upload(spark, args.paths)
        )
        print(f"{rows:,} rows added")
    else:
        job = (
            publishing.publish_inferred_files
            if args.infer_schema
            else publishing.publish_files
        )
        print(f"{job(spark, args.dataset, args.paths):,} rows added")


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a dataset without the rows that repeated publishing doubled."""
    print(f"{upkeep.compact_published(spark, args.dataset):,} rows remain")


def recount(spark: SparkSession, args: Arguments) -> None:
    """Recount a dataset's tokens and apply the limits again."""
    print(
        f"{upkeep.recount_published(spark, args.dataset, _build_quality_gate(spark, args)):,} rows remain"
    )


def relabel(spark: SparkSession, args: Arguments) -> None:
    """Label a dataset's repository records by another list of permissive licenses."""
    policy = tables.read_license_policy(spark, args.permissive_licenses)
    print(f"{upkeep.relabel_published(spark, args.dataset, policy):,} rows rewritten")


def _build_streaming_job(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    if args.stats and not args.job.endswith("-ingest"):
        raise ValueError(f"{args.job} keeps no --stats")
    rows = read_input_stream(
        spark, _STREAM_SOURCE_TABLES[args.job], args.landing, args.max_files
    )
    if args.job == "dedup-winners":
        return totals.stream_dedup_winners(rows, args.output, args.checkpoint)
    if args.job == "publish-lines":
        suffix = (
            "-quarantine"
            if catalog.parse_table_name(args.output) is None
            else "_quarantine"
        )
        quarantine = args.output.rstrip("/") + suffix
        return stream_publish_lines(rows, args.output, quarantine, args.checkpoint)
    if args.job.startswith("store-"):
        key = PAYLOAD_KEYS[_STREAM_SOURCE_TABLES[args.job]]
        return stream_into_store(rows, args.output, key, args.checkpoint)

    if not args.tables:
        raise ValueError(f"{args.job} needs --tables")
    inputs = _build_tables(spark, args)
    target = (args.output, args.checkpoint)
    if args.job == "repo-ingest":
        at_rest = inputs.read("repo_files"), inputs.read("repo_licenses")
        rules = (
            _load_license_policy(spark, args),
            _build_quality_gate(spark, args),
            _build_repo_rules(args),
        )
        return stream_repo_ingest(rows, *at_rest, *target, *rules, stats=args.stats)
    blobs = _build_blob_store(inputs, args)
    extensions = ARCHIVE_EXTENSIONS | dict(args.extensions)
    rules = {"gate": _build_quality_gate(spark, args), "extensions": extensions}
    if args.job == "daily-counts":
        return totals.stream_daily_archive_counts(rows, blobs, *target, **rules)
    return stream_archive_ingest(rows, blobs, *target, **rules, stats=args.stats)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Process the Parquet files that arrive in a landing folder, each row exactly once."""
    job = _build_streaming_job(spark, args)
    if args.every:
        job.trigger(processingTime=f"{args.every} seconds").start().awaitTermination()
    else:
        run_available_now(job)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made report or trial job, and show or store its result."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _extension_list(text: str) -> tuple[str, list[str]]:
    language, equals, names = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text} is not of the form LANGUAGE=ext,ext")
    return language.upper(), [name.lstrip(".") for name in names.split(",") if name]


def _add_extension_list_option(
    command: argparse.ArgumentParser, flag: str, about: str
) -> None:
    shape = {"type": _extension_list, "action": "append", "metavar": "LANGUAGE=ext,ext"}
    command.add_argument(
        flag, **shape, default=[], help=f"replace a language's {about}"
    )


def _table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not location:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=LOCATION")
    return name, location


def _add_table_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--format", default="parquet", help="of the input files, such as orc"
    )
    shape = {"type": _table_location, "action": "append", "metavar": "NAME=LOCATION"}
    about = "take one table from a path, a bucketed store or table:NAME"
    command.add_argument("--table", **shape, default=[], help=about)


def _add_blob_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--blobs", help="folder of gzip objects, instead of archive_blobs"
    )
    _add_extension_list_option(command, "--extensions", "allowed archive extensions")


def _add_repo_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--permissive-licenses", help="text file of permissive license names"
    )
    _add_extension_list_option(
        command, "--repo-suffixes", "selecting repository suffixes"
    )
    for rule, about in [
        ("max_bytes", "a repository file must be smaller"),
        ("content_encoding", "base64 or plain"),
        ("charset", "of base64 contents"),
    ]:
        flag = "--" + rule.replace("_", "-")
        usual = getattr(DEFAULT_REPO_RULES, rule)
        command.add_argument(
            flag, type=type(usual), default=usual, help=f"{about} ({usual})"
        )


def _add_archive_options(
    command: argparse.ArgumentParser, languages: Sequence[str]
) -> None:
    command.add_argument("tables", help=_TABLES_HELP)
    command.add_argument("output", help="folder to write to")
    _add_table_options(command)
    command.add_argument(
        "--shard-bytes", type=int, help="write ordered files of so much content"
    )
    command.add_argument("--compression", help="of those files, such as gzip")
    command.add_argument(
        "--languages",
        nargs="*",
        default=languages,
        help=f"default: {' '.join(languages)}",
    )
    command.add_argument(
        "--listing", help="listing stored by language, instead of archive_meta"
    )
    _add_blob_options(command)


def _add_gate_options(command: argparse.ArgumentParser) -> None:
    for limit in ("min_lines", "max_lines", "max_tokens"):
        flag = "--" + limit.replace("_", "-")
        default = getattr(DEFAULT_QUALITY_GATE, limit)
        command.add_argument(
            flag, type=int, default=default, help=f"default: {default}"
        )
    counting = command.add_mutually_exclusive_group()
    counting.add_argument("--tokenizer", help="count with this tokenizer.json")
    counting.add_argument("--merges", help="count with this Parquet merge table")
    counting.add_argument("--words", action="store_true", help="count words as tokens")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ironquarry", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log what each job has done"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, **options) -> argparse.ArgumentParser:
        about = {"help": run.__doc__, "description": run.__doc__}
        command = commands.add_parser(run.__name__, **about, **options)
        command.set_defaults(run=run)
        return command

    command = add(bucket)
    command.add_argument("tables", help=_TABLES_HELP)
    command.add_argument("name", choices=PAYLOAD_KEYS)
    command.add_argument("store", help="folder of the store; created if absent")
    command.add_argument(
        "--buckets", type=int, help="of a new store: one per 128 MB to 1 GB"
    )
    _add_table_options(command)

    command = add(rebucket)
    command.add_argument("store", help="folder of the store")
    command.add_argument("--buckets", type=int, help="a multiple of the present number")

    command = add(build)
    _add_archive_options(command, DEFAULT_LANGUAGES)
    _add_gate_options(command)
    command.add_argument(
        "--include-repos", action="store_true", help="add the repository tables"
    )
    _add_repo_options(command)
    command.add_argument(
        "--resumable", action="store_true", help="skip the finished sources"
    )

    command = add(export)
    _add_archive_options(command, ["REXX"])
    _add_gate_options(command)

    command = add(check)
    command.add_argument("paths", nargs="+", help="files or folders named *.jsonl")
    command.add_argument(
        "--rows", type=int, default=20, help="how many bad lines to show"
    )

    command = add(publish)
    command.add_argument("dataset", help=f"{_DATASET_HELP}; created if absent")
    command.add_argument("paths", nargs="+", help="files or folders named *.jsonl")
    mode = command.add_mutually_exclusive_group()
    mode.add_argument(
        "--new-only", action="store_true", help="skip records that it has already"
    )
    mode.add_argument(
        "--upsert", action="store_true", help="replace older versions of the files"
    )
    mode.add_argument(
        "--infer-schema", action="store_true", help="accept objects of any shape"
    )

    add(compact).add_argument("dataset", help=_DATASET_HELP)

    command = add(recount)
    command.add_argument("dataset", help=_DATASET_HELP)
    _add_gate_options(command)

    command = add(relabel)
    command.add_argument("dataset", help=_DATASET_HELP)
    command.add_argument(
        "permissive_licenses", help="text file of permissive license names"
    )

    command = add(stream)
    command.add_argument("job", choices=_STREAM_SOURCE_TABLES)
    command.add_argument("landing", help="folder in which the files arrive")
    command.add_argument(
        "output", help="folder, or for records table:NAME; bad lines go beside it"
    )
    command.add_argument(
        "checkpoint", help="folder that records how far the job has come"
    )
    command.add_argument("--tables", help="folder of the input tables that are at rest")
    _add_table_options(command)
    command.add_argument(
        "--stats", help="folder for an ingestion's counts of kept and skipped"
    )
    _add_blob_options(command)
    _add_repo_options(command)
    command.add_argument("--max-files", type=int, help="most files in one batch")
    command.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running, at this pace"
    )
    _add_gate_options(command)

    menu = "\n".join(
        f"  {name}: {function.__doc__}" for name, function in QUERIES.items()
    )
    layout = argparse.RawDescriptionHelpFormatter
    command = add(query, epilog=f"queries:\n{menu}", formatter_class=layout)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    command.add_argument("tables", help="folder of the input tables")
    command.add_argument(
        "--output", help="store the whole result as Parquet in this new folder"
    )
    command.add_argument(
        "--rows", type=int, default=30, help="how many rows to show otherwise"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(message)s")
        logging.getLogger("ironquarry").setLevel(logging.INFO)
    try:
        args.run(create_session(), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
