"""Streaming jobs for blog login attempts. Output tables and state never contain passcodes."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutybook.functions.wallclock import MINUTE_US
from dutybook.operators.blog import accounts
from dutybook.sources.keyed import KeyedTable
from dutybook.sources.raw import RawTables
from dutybook.sources.scratch import current_scratch
from dutybook.sources.sinks import OutputFolder
from dutybook.streaming.deliveries import deduplicate_stream
from dutybook.streaming.job import StreamJob


class _LoginJob(StreamJob):
    """Base job that deduplicates login attempts and looks up their accounts by email.

    On each start, accounts are copied to a scratch table bucketed by email. Passcodes are hashed
    with a per-run secret so that the copy does not expose them.
    """

    def __init__(self, out: OutputFolder, people: DataFrame):
        super().__init__(out)
        self.people = people
        self._secret = secrets.token_hex()
        self._accounts: KeyedTable | None = None

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self._accounts = KeyedTable(
            self.spark,
            current_scratch(self.spark).new_path(),
            "email string, person_id bigint, passcode string",
            key=["email", "person_id"],
        )
        self._accounts.seed(self._masked(self.people.dropna(subset="email")))
        return super().start(*streams, every=every)

    def transform(self, attempts: DataFrame) -> DataFrame:
        return deduplicate_stream(attempts, ["attempt_id"])

    def _with_accounts(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the attempts and matching accounts, with passcodes hashed the same way."""
        return self._masked(batch), self._accounts.read(
            matching=batch.select("email").distinct()
        )

    def _masked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "passcode", F.sha2(F.concat(F.lit(self._secret), "passcode"), 256)
        )


class LoginCheck(_LoginJob):
    """Maintains per-account success and failure counts and last success in ``login_records``."""

    def __init__(self, out: OutputFolder, people: DataFrame):
        super().__init__(out, people)
        self.records = KeyedTable(
            self.spark,
            out.path_of("login_records"),
            "person_id bigint, successes bigint, failures bigint, last_success_at timestamp_ntz",
            key=["person_id"],
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        records = self.records.added_to(
            accounts.summarize_logins(*self._with_accounts(batch)),
            batch_id,
            successes=F.sum("successes"),
            failures=F.sum("failures"),
            last_success_at=F.max("last_success_at"),
        )
        self.records.upsert(records, batch_id)

    def result(self) -> DataFrame:
        return self.records.read()


class FailedLoginBursts(_LoginJob):
    """Sessionizes each email's failed logins less than ``gap_minutes`` apart into ``bursts``.

    Sessions below ``min_failures`` are stored too, because a late attempt can extend or merge
    them. A session merged into an earlier one remains as a tombstone with 0 failures. Each batch
    writes only the sessions it changes.
    """

    def __init__(
        self,
        out: OutputFolder,
        people: DataFrame,
        gap_minutes: int = 10,
        min_failures: int = 5,
    ):
        super().__init__(out, people)
        self.gap_us = gap_minutes * MINUTE_US
        self.min_failures = min_failures
        self.bursts = KeyedTable(
            self.spark,
            out.path_of("bursts"),
            "email string, first_at timestamp_ntz, last_at timestamp_ntz, failures bigint",
            key=["email", "first_at"],
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        failures = accounts.find_failed_attempts(*self._with_accounts(batch))
        new_spans = accounts.aggregate_failure_spans(failures, self.gap_us)
        stored = self.bursts.read(
            before=batch_id, matching=new_spans.select("email").distinct()
        )
        existing_spans = stored.filter("failures > 0").withColumn(
            "was_stored", F.lit(True)
        )
        spans = existing_spans.unionByName(new_spans, allowMissingColumns=True)
        sessionized = accounts.sessionize_spans(spans, self.gap_us)
        sessions = sessionized.groupBy(
            "email", F.col("burst_at").alias("first_at")
        ).agg(
            F.max("last_at").alias("last_at"),
            F.sum("failures").alias("failures"),
            F.bool_or(F.isnull("was_stored")).alias("has_grown"),
        )
        updated_sessions = sessions.filter("has_grown").drop("has_grown")
        superseded = sessionized.filter("was_stored AND first_at <> burst_at")
        tombstones = superseded.select(
            "email", "first_at", "last_at", F.lit(0).alias("failures")
        )
        self.bursts.upsert(updated_sessions.unionByName(tombstones), batch_id)

    def result(self) -> DataFrame:
        """Return the sessions with at least ``min_failures`` failures."""
        return self.bursts.read().filter(F.col("failures") >= self.min_failures)


def stream_login_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Check incoming login attempts and update each account's login summary."""
    raw = RawTables(spark, data_dir)
    job = LoginCheck(
        OutputFolder(spark, out_dir, "login_check", data_dir=data_dir), raw["people"]
    )
    return job.run(raw.stream("login_attempts"), every=every)


def stream_failed_login_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect bursts of failed logins per email as attempts arrive."""
    raw = RawTables(spark, data_dir)
    out = OutputFolder(spark, out_dir, "failed_login_bursts", data_dir=data_dir)
    return FailedLoginBursts(out, raw["people"]).run(
        raw.stream("login_attempts"), every=every
    )
