"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

from __future__ import annotations

import datetime as dt
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.bronze.fhir_export import ingest_export
from claimflow.bronze.landing import (
    BUNDLE_FEED,
    CLAIM_FEED,
    HL7_FEED,
    build_claim_feed,
    land_files,
)
from claimflow.bronze.retention import RETENTION_MONTHS, expire_days, purge_expired
from claimflow.clinical.incremental import ClinicalTables
from claimflow.clinical.patients import load_patients
from claimflow.erasure.clinical import erase_clinical_rows, erase_messages
from claimflow.erasure.files import find_files_mentioning_patients
from claimflow.erasure.layers import erase_patients
from claimflow.erasure.quarantines import (
    erase_clinical_quarantines,
    erase_quarantined_files,
)
from claimflow.functions.parsing import ISO_DATE
from claimflow.gold.publish import query_gold, rebuild_gold
from claimflow.models.claim_model import ClaimModel
from claimflow.models.outcomes import approved_amounts, denial_risk
from claimflow.plans.daily import run_daily_load
from claimflow.plans.incremental import run_catchup, run_incremental_load
from claimflow.plans.lake import Lake
from claimflow.plans.steps import Policy
from claimflow.quality.checks import QualityError
from claimflow.quality.fhir_schema import infer_schema
from claimflow.quality.gold_suite import check_gold
from claimflow.quality.report import (
    GOLD_THRESHOLD,
    publish_report,
    read_report,
    require_all_passed,
    require_gold_quality,
    validate_layers,
)
from claimflow.quality.suites import (
    DEFAULT_LIMITS,
    SUITES,
    Limits,
    build_failure_alerts,
    run_suite,
)
from claimflow.registry import QUERIES
from claimflow.session import SHUFFLE_PARTITIONS, build_session, default_settings
from claimflow.silver.claims import FIELD_PARSERS, new_field_columns
from claimflow.silver.load import MergeMode, quarantine_rejects, load_silver
from claimflow.silver.repair import repair_rows
from claimflow.sources.bundles import bundles_to_bronze
from claimflow.sources.claim_json import parse_claim_files
from claimflow.sources.files import NoFilesError, union_feeds, files_for_run_date
from claimflow.sources.foreign import conform_to_schema, read_any, read_bronze
from claimflow.sources.hl7_messages import mask_messages
from claimflow.sources.patient_json import parse_patient_files
from claimflow.sources.raw_folder import read_raw_files, receipts_path
from claimflow.storage.catalog import register_table
from claimflow.storage.tables import quarantine_path, read_table, write_table
from claimflow.streaming.lasting import confirm_claims, count_admissions
from claimflow.streaming.layers import land_stream, trends_stream, upsert_stream
from claimflow.streaming.monitors import (
    FACILITY_DAY_KEYS,
    QUALITY_WINDOW_KEYS,
    admission_counts,
    confirmed_claims,
    quality_windows,
)
from claimflow.streaming.runner import Progress, read_file_stream, read_table_stream
from claimflow.views import SILVER_PATH

log = logging.getLogger(__name__)

FEEDS = {"claims": CLAIM_FEED, "bundles": BUNDLE_FEED, "hl7": HL7_FEED}
OUTCOMES = {"denial": denial_risk, "approval": approved_amounts}

STREAM_OPTIONS = (
    "output",
    "checkpoint",
    "interval",
    "files-per-batch",
    "state-partitions",
)
FILE_OPTIONS = ("format", "pattern")
POLICY_OPTIONS = ("threshold", "min-rows", "max-rows", "new-field")


def _row_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _new_field(text: str) -> tuple[str, str]:
    name, _, field_type = text.partition(":")
    if (field_type or "text") not in FIELD_PARSERS:
        raise ArgumentTypeError(f"a field is one of: {', '.join(FIELD_PARSERS)}")
    return name, field_type or "text"


OPTIONS = {
    "input": {"required": True, "help": "path to read"},
    "output": {"required": True, "help": "path to write"},
    "format": {
        "default": "parquet",
        "help": "raw for files as they were delivered, else the Spark format of a table",
    },
    "pattern": {
        "default": "*",
        "help": "of a raw --input folder, take only files with such names, as in claims*.json",
    },
    "new-field": {
        "type": _new_field,
        "action": "append",
        "default": [],
        "help": "a field to keep: NAME[:number]",
    },
    "table-format": {
        "default": "parquet",
        "help": "the Spark format of the table to read",
    },
    "feed": {"choices": FEEDS, "required": True},
    "only-date": {
        "type": dt.date.fromisoformat,
        "help": "take only the files of this run date",
    },
    "run-date": {"type": dt.date.fromisoformat, "required": True},
    "last-date": {
        "type": dt.date.fromisoformat,
        "help": "leave the files of later run dates waiting",
    },
    "batch-date": {
        "type": dt.date.fromisoformat,
        "help": "the day whose volume is judged; by default the latest",
    },
    "mode": {
        "type": MergeMode,
        "choices": list(MergeMode),
        "default": MergeMode.REPLACE,
    },
    "date-layout": {"default": ISO_DATE, "help": "how service dates are written"},
    "rejected": {
        "help": "the table of the rows that silver refuses; by default it lies beside silver"
    },
    "repair": {
        "action": "store_true",
        "help": "first rewrite dates, amounts and statuses that have one reading",
    },
    "report": {
        "help": "a quality report that must pass first; without it the silver rules are run"
    },
    "threshold": {
        "type": float,
        "default": GOLD_THRESHOLD,
        "help": "least percentage of silver rules passed",
    },
    "min-rows": {
        "type": int,
        "default": DEFAULT_LIMITS.min_rows,
        "help": "the fewest rows expected",
    },
    "max-rows": {
        "type": _row_limit,
        "default": DEFAULT_LIMITS.max_rows,
        "help": "the most rows expected, or none",
    },
    "layer": {"choices": SUITES, "required": True},
    "data-path": {"required": True, "help": "the layer's table"},
    "bronze": {"required": True, "help": "the bronze claims table"},
    "silver": {"required": True, "help": "the silver table"},
    "gold": {"required": True, "help": "the folder of the gold tables"},
    "trends": {"help": "gold folder in which to keep the diagnosis trends current"},
    "codes": {"required": True, "help": "the table of diagnosis codes"},
    "requests": {"required": True, "help": "the table of erasure requests"},
    "clinical": {
        "nargs": 2,
        "metavar": ("LABS", "CODES"),
        "help": "keep the clinical tables current too, from these",
    },
    "hl7": {"required": True, "help": "the HL7 files"},
    "lake": {"required": True, "help": "root folder of all layers"},
    "database": {"default": "claims"},
    "table": {"help": "name of a catalog table"},
    "location": {
        "help": "the bronze folder; with --table, it is first listed in the catalog under that name"
    },
    "as-of": {"type": dt.date.fromisoformat, "required": True},
    "months": {"type": int, "default": RETENTION_MONTHS},
    "query": {"required": True, "help": "SQL text"},
    "name": {
        "choices": QUERIES,
        "required": True,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "from-silver": {
        "help": "a stored silver table for reports to read instead of cleaning bronze anew"
    },
    "outcome": {"choices": OUTCOMES, "required": True},
    "cutoff": {
        "type": dt.date.fromisoformat,
        "required": True,
        "help": "first day of care that is held out",
    },
    "model": {"required": True, "help": "the model's folder"},
    "figures": {
        "choices": ("quality", "admissions"),
        "required": True,
        "help": "of bronze claims, or of HL7 files",
    },
    "files-per-batch": {
        "type": int,
        "help": "the most input files that one batch takes",
    },
    "memory-days": {
        "type": int,
        "help": "bound the state by forgetting messages and claims delivered longer ago",
    },
    "state-partitions": {
        "type": int,
        "default": SHUFFLE_PARTITIONS.default,
        "help": "fixed at a stream's first start",
    },
    "checkpoint": {"required": True, "help": "where the stream saves its progress"},
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
}

Job = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[Job, Sequence[str]] = {}


def command(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, with the given options."""

    def register(job: Job) -> Job:
        COMMANDS[job] = options
        return job

    return register


@command("feed", "input", "output", *FILE_OPTIONS, "only-date", "new-field")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest source files into bronze exactly once."""
    files_df = _read_input_files(spark, args, args.output, args.only_date)
    feed = (
        build_claim_feed(list(dict(args.new_field)))
        if args.feed == "claims"
        else FEEDS[args.feed]
    )
    land_files(
        files_for_run_date(files_df, args.only_date) if args.only_date else files_df,
        feed,
        args.output,
    )


@command("input", "output")
def ingest_fhir(spark: SparkSession, args: Namespace) -> None:
    """Ingest a directory of claim, patient and bundle files into one bronze table per resource type."""
    ingest_export(spark, args.input, args.output)


@command("input", "output", *FILE_OPTIONS)
def crawl(spark: SparkSession, args: Namespace) -> None:
    """Infer the nested schema of the resources in FHIR bundles."""
    write_table(infer_schema(_read_input_files(spark, args)), args.output)


@command("input", "output", *FILE_OPTIONS)
def patients(spark: SparkSession, args: Namespace) -> None:
    """Build the patient table from FHIR Patient resources in files, the ingest-fhir output table, or nested rows."""
    resources_df = (
        _read_input_files(spark, args)
        if args.format == "raw"
        else read_any(spark, args.input, args.format)
    )
    load_patients(
        (
            parse_patient_files(resources_df)
            if "body" in resources_df.columns
            else resources_df
        ),
        args.output,
    )


@command("input", "output", *FILE_OPTIONS)
def labs(spark: SparkSession, args: Namespace) -> None:
    """Merge unprocessed CSV files into the `labs` table in the clinical directory."""
    ClinicalTables(spark, args.output).load_labs(
        _read_input_files(spark, args, f"{args.output}/labs")
    )


@command("input", "output", *FILE_OPTIONS, "codes")
def encounters(spark: SparkSession, args: Namespace) -> None:
    """Merge unprocessed HL7 files into the visit, patient and diagnosis tables in the clinical directory."""
    files_df = _read_input_files(spark, args, f"{args.output}/visits")
    ClinicalTables(spark, args.output).load_messages(
        files_df, read_table(spark, args.codes, schemas.DIAGNOSIS_CODES)
    )


@command("input", "output", *FILE_OPTIONS)
def mask(spark: SparkSession, args: Namespace) -> None:
    """Write HL7 messages with names, birth dates, addresses and phone numbers masked."""
    write_table(mask_messages(_read_input_files(spark, args)), args.output)


@command(
    "input",
    "output",
    *FILE_OPTIONS,
    "mode",
    "date-layout",
    "repair",
    "rejected",
    "new-field",
)
def silver(spark: SparkSession, args: Namespace) -> None:
    """Clean bronze claims or raw claim files and merge them into silver, creating the table if needed."""
    new_fields = dict(args.new_field)
    if args.format == "raw":
        bronze_df = parse_claim_files(
            _read_input_files(spark, args, args.output), list(new_fields)
        )
    else:
        bronze_df = read_bronze(spark, args.input, args.format, list(new_fields))
    if args.repair:
        bronze_df = repair_rows(bronze_df)
    quarantine_rejects(
        bronze_df, args.rejected or quarantine_path(args.output), args.date_layout
    )
    load_silver(
        bronze_df,
        args.output,
        args.mode,
        args.date_layout,
        new_field_columns(new_fields),
    )


@command("input", "output", *FILE_OPTIONS, "mode")
def bundles(spark: SparkSession, args: Namespace) -> None:
    """Load active claims from FHIR bundles into silver as pending claims."""
    bronze_df = bundles_to_bronze(_read_input_files(spark, args))
    quarantine_rejects(bronze_df, quarantine_path(args.output))
    load_silver(bronze_df, args.output, args.mode)


@command("input", "table-format", "output", "report", "threshold")
def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gold tables from silver, if silver passes the quality gate."""
    claims_df = read_any(spark, args.input, args.table_format)
    non_empty_limits = Limits(min_rows=1, max_rows=None)
    results = (
        read_report(spark, args.report)
        if args.report
        else run_suite(claims_df, "silver", non_empty_limits)
    )
    require_gold_quality(results, args.threshold)
    rebuild_gold(claims_df, args.output)


@command("input", "query", "output")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the gold tables and write the result."""
    write_table(query_gold(spark, args.input, args.query), args.output)


@command("name", "input", "output", "from-silver")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and write the result."""
    with default_settings(
        spark, {SILVER_PATH: args.from_silver} if args.from_silver else {}
    ):
        write_table(QUERIES[args.name](spark, args.input), args.output)


@command("outcome", "silver", "cutoff", "model")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a claim outcome model on service dates before the cutoff and save it with its holdout metrics."""
    OUTCOMES[args.outcome](read_table(spark, args.silver), args.cutoff, args.model)


@command("model", "input", "output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score silver claims with a saved model, predicting the denial probability or the fraction approved."""
    scored_df = ClaimModel.load(spark, args.model).score(read_table(spark, args.input))
    write_table(scored_df.select("claim_id", "prediction"), args.output)


@command("layer", "data-path", "table-format", "output", "min-rows", "max-rows")
def check(spark: SparkSession, args: Namespace) -> None:
    """Run one layer's quality rules and publish the report."""
    claims_df = (read_bronze if args.layer == "bronze" else read_any)(
        spark, args.data_path, args.table_format
    )
    publish_report(run_suite(claims_df, args.layer, _build_limits(args)), args.output)


@command("silver", "gold", "output")
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the gold tables against silver and publish the report. Fails if any rule fails."""
    require_all_passed(
        publish_report(
            check_gold(read_table(spark, args.silver), args.gold), args.output
        )
    )


@command(
    "bronze", "silver", "output", "threshold", "min-rows", "max-rows", "batch-date"
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Publish the bronze and silver quality report and the alerts, then enforce the gold quality gate."""
    bronze_df = read_bronze(spark, args.bronze)
    limits = _build_limits(args)
    batch_date = args.batch_date or bronze_df.agg(F.max("ingest_date")).first()[0]
    results = validate_layers(
        bronze_df, read_table(spark, args.silver), args.output, limits, batch_date
    )
    write_table(build_failure_alerts(bronze_df, limits), f"{args.output}/alerts")
    require_gold_quality(results, args.threshold)


@command("input", "lake", "run-date", *FILE_OPTIONS, *POLICY_OPTIONS)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Load one day's claim files through all layers. Fails if there are no files or the gold quality gate fails."""
    lake = Lake(args.lake)
    files_df = _read_input_files(spark, args, lake.bronze_claims, args.run_date)
    log.info(
        "%s",
        run_daily_load(files_df, lake, args.run_date, _build_policy(args))
        .first()
        .asDict(),
    )
    require_gold_quality(
        read_report(spark, lake.quality_report(args.run_date)), args.threshold
    )


@command("input", "lake", "last-date", *FILE_OPTIONS, *POLICY_OPTIONS)
def catchup(spark: SparkSession, args: Namespace) -> None:
    """Load all pending claim files through all layers in one batch. Fails if the gold quality gate fails."""
    lake = Lake(args.lake)
    summary = run_catchup(
        _read_input_files(spark, args, lake.bronze_claims),
        lake,
        args.last_date,
        _build_policy(args),
    ).first()
    log.info("%s", summary.asDict())
    require_gold_quality(
        read_report(spark, lake.quality_report(summary.run_no)), args.threshold
    )


@command("input", "hl7", "lake", "database", "clinical", *FILE_OPTIONS, *POLICY_OPTIONS)
def incremental(spark: SparkSession, args: Namespace) -> None:
    """Load unprocessed files and register the tables in the catalog. Fails if the gold quality gate fails."""
    lake = Lake(args.lake)
    messages_df = _read_files(spark, args.hl7, args.format, lake.bronze_hl7)
    run_no = run_incremental_load(
        _read_input_files(spark, args, lake.bronze_claims),
        messages_df,
        lake,
        args.database,
        _build_policy(args),
    )
    if args.clinical:
        lab_files_df = _read_files(
            spark, args.clinical[0], args.format, f"{lake.clinical}/labs"
        )
        codes_df = read_table(spark, args.clinical[1], schemas.DIAGNOSIS_CODES)
        log.info(
            "%s",
            ClinicalTables(spark, lake.clinical).load(
                messages_df, lab_files_df, codes_df
            ),
        )
    if run_no:
        require_gold_quality(
            read_report(spark, lake.quality_report(run_no)), args.threshold
        )


@command("requests", "bronze", "silver", "gold", "rejected")
def erase(spark: SparkSession, args: Namespace) -> None:
    """Apply patient erasure requests to the claims in all layers, including rejected claims."""
    requests_df = read_table(spark, args.requests, schemas.ERASURE_REQUESTS)
    erase_patients(requests_df, args.bronze, args.silver, args.gold, args.rejected)


@command("requests", "lake")
def erase_clinical(spark: SparkSession, args: Namespace) -> None:
    """Apply patient erasure requests to a lake's HL7 segments and clinical tables."""
    requests_df = read_table(spark, args.requests, schemas.ERASURE_REQUESTS)
    lake = Lake(args.lake)
    erase_clinical_rows(requests_df, lake.clinical)
    erase_messages(requests_df, lake.bronze_hl7)


@command("requests", "lake")
def erase_quarantined(spark: SparkSession, args: Namespace) -> None:
    """Delete a lake's quarantined files and lines that reference a patient with an erasure request."""
    requests_df = read_table(spark, args.requests, schemas.ERASURE_REQUESTS)
    lake = Lake(args.lake)
    for bronze_path in (lake.bronze_claims, lake.bronze_hl7):
        erase_quarantined_files(requests_df, bronze_path)
    erase_clinical_quarantines(requests_df, lake.clinical)


@command("requests", "input", "output", *FILE_OPTIONS)
def find_files(spark: SparkSession, args: Namespace) -> None:
    """List the source or quarantined files that reference a patient with an erasure request."""
    files_df = _read_input_files(spark, args)
    matches_df = find_files_mentioning_patients(
        read_table(spark, args.requests, schemas.ERASURE_REQUESTS),
        union_feeds({args.input: files_df}),
    )
    write_table(
        matches_df.join(files_df.select("file_id", "file_name"), "file_id"), args.output
    )


@command("feed", "input", *STREAM_OPTIONS)
def stream_bronze(spark: SparkSession, args: Namespace) -> None:
    """Stream source files into bronze as they are appended to the input table."""
    files_df = read_file_stream(spark, args.input, args.files_per_batch)
    land_stream(
        files_df, args.output, _build_stream_config(args), FEEDS[args.feed]
    ).awaitTermination()


@command("input", "trends", "threshold", *STREAM_OPTIONS)
def stream_silver(spark: SparkSession, args: Namespace) -> None:
    """Stream new bronze rows and upsert them into silver."""
    bronze_df = read_table_stream(
        spark, args.input, schemas.BRONZE_CLAIMS, args.files_per_batch
    )
    if args.trends:
        trends_stream(
            bronze_df,
            args.output,
            args.trends,
            _build_stream_config(args),
            args.threshold,
        ).awaitTermination()
    else:
        upsert_stream(
            bronze_df, args.output, _build_stream_config(args)
        ).awaitTermination()


@command("figures", "input", "memory-days", *STREAM_OPTIONS)
def stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Publish the daily metrics updated by each micro-batch."""
    config = _build_stream_config(args)
    if args.figures == "quality":
        bronze_df = read_table_stream(
            spark, args.input, schemas.BRONZE_CLAIMS, args.files_per_batch
        )
        stream = config.publish_changes(
            quality_windows(bronze_df), args.output, QUALITY_WINDOW_KEYS
        )
    elif args.memory_days is None:
        stream = count_admissions(
            read_file_stream(spark, args.input, args.files_per_batch),
            args.output,
            config,
        )
    else:
        counts_df = admission_counts(
            read_file_stream(spark, args.input, args.files_per_batch), args.memory_days
        )
        stream = config.publish_changes(counts_df, args.output, FACILITY_DAY_KEYS)
    stream.awaitTermination()


@command("bronze", "hl7", "memory-days", *STREAM_OPTIONS)
def stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Match claims to admissions and append each confirmed claim as soon as both records arrive."""
    bronze_df = read_table_stream(
        spark, args.bronze, schemas.BRONZE_CLAIMS, args.files_per_batch
    )
    messages_df = read_file_stream(spark, args.hl7, args.files_per_batch)
    config = _build_stream_config(args)
    if args.memory_days is None:
        stream = confirm_claims(bronze_df, messages_df, args.output, config)
    else:
        stream = config.append_to(
            confirmed_claims(bronze_df, messages_df, memory_days=args.memory_days),
            args.output,
        )
    stream.awaitTermination()


@command("table", "location", "as-of", "months")
def purge(spark: SparkSession, args: Namespace) -> None:
    """Expire old bronze partitions for all readers and log their dates so the directories can be deleted."""
    if not args.table and not args.location:
        raise SystemExit("purge needs --table or --location")
    if args.table and args.location:
        register_table(spark, args.table, args.location, ["ingest_date"])
    expired_days = (purge_expired if args.table else expire_days)(
        spark, args.table or args.location, args.as_of, args.months
    )
    log.info("expired: %s", ", ".join(map(str, expired_days)) or "nothing")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 on a data error: no input files, a failed check or a failed gold quality gate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimflow").setLevel(logging.INFO)
    try:
        args.job(
            SparkSession.getActiveSession()
            or build_session(f"claimflow {args.job.__name__}"),
            args,
        )
    except (NoFilesError, QualityError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in options:
            aliases = [f"--{name}-path"] if name in ("input", "output") else []
            subparser.add_argument(f"--{name}", *aliases, **OPTIONS[name])
    return parser


def _read_input_files(
    spark: SparkSession,
    args: Namespace,
    target_path: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    return _read_files(
        spark, args.input, args.format, target_path, run_date, args.pattern
    )


def _read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    target_path: str | None,
    run_date: dt.date | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Read source files. For raw files, receipts stored next to `target_path` keep file IDs stable across runs."""
    if file_format == "raw":
        return read_raw_files(
            spark, path, run_date, target_path and receipts_path(target_path), pattern
        )
    return conform_to_schema(
        read_any(spark, path, file_format).withColumnRenamed("message", "body"),
        schemas.DELIVERED_FILES,
    )


def _build_stream_config(args: Namespace) -> Progress:
    return Progress(args.checkpoint, args.interval, args.state_partitions)


def _build_limits(args: Namespace) -> Limits:
    return Limits(min_rows=args.min_rows, max_rows=args.max_rows)


def _build_policy(args: Namespace) -> Policy:
    return Policy(args.threshold, _build_limits(args), dict(args.new_field))
