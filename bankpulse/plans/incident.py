"""Incident analysis jobs: daily approval series, changepoints, shortfall, impact, attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changepoint as C
from ..operators import funnel
from ..operators import grading as G
from ..session import cut_lineage
from .retention import Economics
from .warehouse import Warehouse

THRESHOLD = 25.0
# Focus segment and time window of the incident follow-ups.
FOCUS_PLATFORM, FOCUS_DOC = "android", "national_id"
WEEKLY_CUTOFF = "2026-05-31"
LAST_ATTEMPT_SINCE = "2025-08-01"
KNOWN_INCIDENT = ("android", "national_id", "2025-07-14", "2025-09-03", 0.67, 0.93)
REASON_WINDOW = ("2025-11-10 00:00:00", "2026-01-08 00:00:00")


class Incidents:
    """Incident tables derived from one warehouse."""

    def __init__(self, wh: Warehouse, threshold: float = THRESHOLD):
        self.wh, self.threshold = wh, threshold
        self._c: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._c:
            self._c[name] = build()
        return self._c[name]

    @property
    def series(self) -> DataFrame:
        # Days x segments rows, read by the scan, the detection and the shortfall: cut once.
        return self._get("series", lambda: cut_lineage(C.fill_days(self.wh.kyc_daily)))

    @property
    def scan(self) -> DataFrame:
        return self._get("scan", lambda: C.scan_changepoint(self.series))

    @property
    def detected(self) -> DataFrame:
        return self._get("detected", lambda: C.detect_incidents(self.series, self.threshold))

    @property
    def shortfall(self) -> DataFrame:
        return self._get("shortfall", lambda: C.shortfall(self.series, self.detected))

    @property
    def impact(self) -> DataFrame:
        blended = Economics(self.wh).blended
        return self._get("impact", lambda: C.incident_impact(self.shortfall, self.wh.user_profile, blended))

    @property
    def attribution(self) -> DataFrame:
        return self._get("attribution", lambda: C.attribute_release(self.detected, self.wh.raw("app_releases")))

    @property
    def reasons(self) -> DataFrame:
        return self._get("reasons", lambda: C.reason_shift(self.wh.reject_reasons_monthly, self.detected))


def daily_approval_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily decisions and approvals per segment, zero-filled between its first and last day."""
    return Incidents(Warehouse(spark, source_dir)).series


def changepoint_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best single change in each segment's daily approval rate, with its score."""
    return Incidents(Warehouse(spark, source_dir)).scan


def incident_detection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments whose approval rate broke, with recovery and pooled rates."""
    return Incidents(Warehouse(spark, source_dir)).detected


def approval_shortfall_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approvals lost after each break against the segment's earlier rate."""
    return Incidents(Warehouse(spark, source_dir)).shortfall


def incident_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activations and margin lost through each incident."""
    return Incidents(Warehouse(spark, source_dir)).impact


def release_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The release in force on the segment's platform at each break and recovery."""
    return Incidents(Warehouse(spark, source_dir)).attribution


def reason_shift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejections by reason before and after each break."""
    return Incidents(Warehouse(spark, source_dir)).reasons


def weekly_approval_rates_job(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Weekly approval rate of the focus segment against the rest, with Wilson intervals."""
    wh = wh or Warehouse(spark, source_dir)
    return C.rate_series(wh.kyc_daily, FOCUS_PLATFORM, FOCUS_DOC, WEEKLY_CUTOFF)


def last_attempt_approval_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly approval rate by month of last submission, focus segment against the rest."""
    wh = Warehouse(spark, source_dir)
    return funnel.last_attempt_rates(wh.raw("funnel_events"), wh.raw("users"), FOCUS_PLATFORM, FOCUS_DOC,
                                     LAST_ATTEMPT_SINCE)


def rank_reject_reasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reject reasons of the focus segment in the incident window, most frequent first."""
    wh = Warehouse(spark, source_dir)
    return funnel.rank_reasons(wh.raw("funnel_events"), wh.raw("users"), FOCUS_PLATFORM, FOCUS_DOC, *REASON_WINDOW)


def version_at_event_job(spark: SparkSession, source_dir: str, behind: int = 0) -> DataFrame:
    """Each document submission tagged with the release in force on its platform."""
    wh = Warehouse(spark, source_dir)
    subs = (wh.raw("funnel_events").filter(F.col("event_type") == funnel.SUBMITTED)
            .select("event_id", "user_id", "event_ts").dropDuplicates(["event_id"]))
    ev = subs.join(wh.raw("users").select("user_id", F.col("device").alias("platform")), "user_id", "left")
    out = C.version_at(ev, wh.raw("app_releases"), behind)
    return out.select("event_id", "platform", "event_ts", "release_version", "release_date")


def kyc_incident_report_job(spark: SparkSession, source_dir: str, inc: Incidents | None = None) -> DataFrame:
    """One row per detected incident: break, recovery, levels, lost approvals, activations and
    margin, the releases in force at the break and the recovery, and rejections by reason."""
    inc = inc or Incidents(Warehouse(spark, source_dir))
    seg = C.SEGMENT
    d, s, i, a = inc.detected, inc.shortfall, inc.impact, inc.attribution
    out = C.join_segments(d.drop("recovery_score"), s.select(*seg, "lost_approvals", "net_shortfall"), seg, "left")
    out = C.join_segments(out, i.select(*seg, "lost_activations", "lost_margin_eur"), seg, "left")
    out = C.join_segments(out, a.select(*seg, "break_version", "break_gap_days", "recovery_version"), seg, "left")
    reasons = inc.reasons.groupBy(*seg).agg(F.sort_array(F.collect_list(F.struct("period", "reject_reason", "n_rejections"))).alias("reasons"))
    return C.join_segments(out, reasons, seg, "left")


def incident_segments_all_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every break of every segment's approval rate, rises and drops."""
    return C.all_breaks(Incidents(Warehouse(spark, source_dir)).series, THRESHOLD)


def incident_recovery_job(spark: SparkSession, source_dir: str, wh: Warehouse | None = None, known: DataFrame | None = None) -> DataFrame:
    """Detected incidents graded against the known ones."""
    if known is None:
        known = spark.createDataFrame([KNOWN_INCIDENT], "platform string, doc_type string, start string, end string, level_during double, level_after double")
    return G.incident_recovery(Incidents(wh or Warehouse(spark, source_dir)).detected, known)


def incident_alarm_replay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """When a nightly scan would first have raised the alarm per segment, and the approvals lost after that."""
    return C.first_alarm(Incidents(Warehouse(spark, source_dir)).series, THRESHOLD)
