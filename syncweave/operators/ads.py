"""Daily ad metrics: decoding landed Meta and Google pages and refreshing
stored history from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.functions.convert import micros_to_currency, to_bigint, to_date_iso, to_decimal
from syncweave.functions.records import json_type, parses
from syncweave.operators.incremental import ACCOUNT_KEY, trim_last_day
from syncweave.session import prepare
from syncweave.sources.pages import commit_status

PAGE_COLUMNS = ["request_id", "page_no", "fetched_at"]
REQUEST = [*ACCOUNT_KEY, "request_id"]

META_FIELDS = ["account_id", "ad_id", "ad_name", "campaign_id", "campaign_name", "date_start",
               "date_stop", "impressions", "reach", "clicks", "spend"]
META_COLUMNS = ["account_id", "ad_id", "ad_name", "campaign_id", "campaign_name", "date",
                "impressions", "reach", "clicks", "spend", "project_name", "source_id"]
GOOGLE_COLUMNS = ["account_id", "ad_id", "ad_name", "campaign_id", "campaign_name", "date",
                  "impressions", "clicks", "engagements", "spend", "project_name", "source_id"]


def _elements(body: Column, key: str) -> Column:
    """The list at ``key``, each element on its own: one that is odd takes no
    other with it. NULL without a list."""
    return F.from_json(body, f"{key} array<variant>").getField(key)


def _text(element: Column, path: str) -> Column:
    return F.try_variant_get(element, f"$.{path}", "string")


def with_ad_status(pages: DataFrame) -> DataFrame:
    """Adds ``good``: status 200 and a list at ``data`` (Meta) or ``results`` (Google)."""
    has_list = F.when(
        F.col("platform") == "meta",
        F.from_json(F.col("body"), "data array<string>").getField("data").isNotNull(),
    ).when(
        F.col("platform") == "google",
        F.from_json(F.col("body"), "results array<string>").getField("results").isNotNull(),
    ).otherwise(F.lit(False))
    prepare(pages.sparkSession)
    return pages.withColumn("good", (F.col("status") == 200) & parses(F.col("body")) & has_list)


def ad_page_rejections(pages: DataFrame) -> DataFrame:
    """Ad pages that cannot be used and why (status, unparseable, no_records, empty)."""
    lst = F.when(
        F.col("platform") == "meta", F.from_json(F.col("body"), "data array<string>").getField("data")
    ).when(
        F.col("platform") == "google",
        F.from_json(F.col("body"), "results array<string>").getField("results"),
    )
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(~parses(F.col("body")), "unparseable")
        .when(lst.isNull(), "no_records")
        .when(F.size(lst) == 0, "empty")
    )
    return pages.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def meta_insight_rows(pages: DataFrame, carry: list[str] = ()) -> DataFrame:
    """One typed row per element of good Meta pages. Unreadable values give
    NULL and the row stays; tenant columns come from the page. ``carry``
    names further page columns to keep."""
    prepare(pages.sparkSession)
    good = pages.filter((F.col("platform") == "meta") & (F.col("status") == 200) & parses(F.col("body")))
    rows = good.select(
        *PAGE_COLUMNS, "window_start", "project_name", "source_id", *carry,
        F.posexplode(_elements(F.col("body"), "data")).alias("pos", "e"),
    ).filter(json_type(F.col("e")).startswith("OBJECT"))
    e = F.col("e")
    return rows.select(
        *PAGE_COLUMNS, F.col("pos").cast("int").alias("pos"), "window_start",
        to_bigint(_text(e, "account_id")).alias("account_id"),
        to_bigint(_text(e, "ad_id")).alias("ad_id"),
        _text(e, "ad_name").alias("ad_name"),
        to_bigint(_text(e, "campaign_id")).alias("campaign_id"),
        _text(e, "campaign_name").alias("campaign_name"),
        to_date_iso(_text(e, "date_start")).alias("date"),
        to_bigint(_text(e, "impressions")).alias("impressions"),
        to_bigint(_text(e, "reach")).alias("reach"),
        to_bigint(_text(e, "clicks")).alias("clicks"),
        to_decimal(_text(e, "spend"), "decimal(20,6)").alias("spend"),
        "project_name", "source_id", *carry,
    )


def google_report_rows(pages: DataFrame) -> DataFrame:
    """One typed row per element of good Google pages; the ad group stands for
    the ad. Elements with a missing or unreadable id, metric or date are
    dropped. Spend is ``cost_micros / 1e6`` exactly."""
    prepare(pages.sparkSession)
    good = pages.filter((F.col("platform") == "google") & (F.col("status") == 200) & parses(F.col("body")))
    rows = good.select(
        *PAGE_COLUMNS, "window_start", "account_id", "project_name", "source_id",
        F.posexplode(_elements(F.col("body"), "results")).alias("pos", "e"),
    ).filter(json_type(F.col("e")).startswith("OBJECT"))
    e = F.col("e")
    micros = to_bigint(_text(e, "metrics.cost_micros"))
    out = rows.select(
        *PAGE_COLUMNS, F.col("pos").cast("int").alias("pos"), "window_start", "account_id",
        to_bigint(_text(e, "ad_group.id")).alias("ad_id"),
        _text(e, "ad_group.name").alias("ad_name"),
        to_bigint(_text(e, "campaign.id")).alias("campaign_id"),
        _text(e, "campaign.name").alias("campaign_name"),
        to_bigint(_text(e, "metrics.impressions")).alias("impressions"),
        to_bigint(_text(e, "metrics.clicks")).alias("clicks"),
        to_bigint(_text(e, "metrics.engagements")).alias("engagements"),
        micros.alias("cost_micros"),
        micros_to_currency(micros).alias("spend"),
        to_date_iso(_text(e, "segments.date")).alias("date"),
        "project_name", "source_id",
    )
    required = ["ad_id", "campaign_id", "impressions", "clicks", "engagements", "cost_micros", "date"]
    for c in required:
        out = out.filter(F.col(c).isNotNull())
    return out.drop("cost_micros")


def google_cost_rows(pages: DataFrame) -> DataFrame:
    """Cost in micros of every Google element with its currency amount."""
    prepare(pages.sparkSession)
    good = pages.filter((F.col("platform") == "google") & (F.col("status") == 200) & parses(F.col("body")))
    rows = good.select(
        *PAGE_COLUMNS, F.posexplode(_elements(F.col("body"), "results")).alias("pos", "e")
    ).filter(json_type(F.col("e")).startswith("OBJECT"))
    micros = to_bigint(_text(F.col("e"), "metrics.cost_micros"))
    return rows.select(
        *PAGE_COLUMNS, F.col("pos").cast("int").alias("pos"),
        micros.alias("cost_micros"), micros_to_currency(micros).alias("spend"),
    )


def ad_request_status(pages: DataFrame) -> DataFrame:
    """Per ad request: account, window and whether every fetch of it was good."""
    return with_ad_status(pages).groupBy(*ACCOUNT_KEY, "platform", "request_id").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.bool_and("good").alias("request_good"),
    )


@dataclass
class Refresh:
    """The parts of one history refresh, kept apart so that run logs can count them."""

    accounts: DataFrame        # routed account keys of the platform
    existing: DataFrame        # stored history of those accounts
    refreshed: DataFrame       # account keys that got new data
    trimmed: DataFrame         # existing minus refreshed accounts' last day
    requests: DataFrame        # requests taken in: account keys and window
    new_rows: DataFrame        # decoded rows added
    result: DataFrame          # history after the refresh


def meta_refresh(accounts: DataFrame, history: DataFrame, pages: DataFrame) -> Refresh:
    """Refresh stored Meta history from landed weekly insight pages.

    Per account, requests before its first failed one are committed. An
    account with a committed request loses its last stored day and gains
    the decoded rows; where weekly windows overlap, each (ad, day) keeps
    only rows of its latest window. Whole-row repeats then collapse.
    """
    keys = accounts.select(*ACCOUNT_KEY).distinct()
    meta_pages = pages.filter(F.col("platform") == "meta").join(keys, ACCOUNT_KEY, "left_semi")
    status = commit_status(ad_request_status(meta_pages), ACCOUNT_KEY)
    taken = status.filter("committed").select(*REQUEST, "window_start", "window_end")
    committed = taken.select(*REQUEST)
    refreshed = status.filter("committed").select(*ACCOUNT_KEY).distinct()
    decoded = meta_insight_rows(meta_pages.join(committed, REQUEST, "left_semi"))
    day_key = [*ACCOUNT_KEY, "ad_id", "date"]
    latest = Window.partitionBy(*day_key)
    new_rows = (
        decoded.withColumn("_latest", F.max("window_start").over(latest))
        .filter(F.col("window_start") == F.col("_latest"))
        .select(*META_COLUMNS)
    )
    existing = history.join(keys, ACCOUNT_KEY, "left_semi").select(*META_COLUMNS)
    trimmed = trim_last_day(existing, refreshed)
    result = trimmed.unionByName(new_rows).distinct()
    return Refresh(keys, existing, refreshed, trimmed, taken, new_rows, result)


def google_refresh(accounts: DataFrame, history: DataFrame, pages: DataFrame) -> Refresh:
    """Refresh stored Google history from landed report pages.

    Each account with a good request loses its last stored day and gains the
    decoded rows. Identical rows are kept: sibling ads of one ad group can
    report equal metrics."""
    keys = accounts.select(*ACCOUNT_KEY).distinct()
    google_pages = pages.filter(F.col("platform") == "google").join(keys, ACCOUNT_KEY, "left_semi")
    status = ad_request_status(google_pages).filter("request_good")
    refreshed = status.select(*ACCOUNT_KEY).distinct()
    new_rows = google_report_rows(
        google_pages.join(status.select(*REQUEST), REQUEST, "left_semi")
    ).select(*GOOGLE_COLUMNS)
    existing = history.join(keys, ACCOUNT_KEY, "left_semi").select(*GOOGLE_COLUMNS)
    trimmed = trim_last_day(existing, refreshed)
    result = trimmed.unionByName(new_rows)
    return Refresh(keys, existing, refreshed, trimmed, status, new_rows, result)


METRICS = ["impressions", "reach", "clicks", "spend", "engagements"]


def refresh_conflicts(history: DataFrame, refresh: Refresh) -> DataFrame:
    """Stored rows on days that a refresh reads again whose metrics no new row of the
    same ad and day has, each beside every new row (``new_*``, NULL if there is none).

    NULLs are equal, repeated rows count once. Windows are spelt out as days, which the
    calendar bounds, so stored rows meet them in an equi-join and not in a range join.
    """
    key = [*ACCOUNT_KEY, "ad_id", "date"]
    days = refresh.requests.filter("window_start <= window_end").select(
        *ACCOUNT_KEY, F.explode(F.sequence("window_start", "window_end")).alias("date")).distinct()
    stored = history.join(days, [*ACCOUNT_KEY, "date"], "left_semi").select(*key, *METRICS).distinct()
    types = {field.name: field.dataType for field in stored.schema}
    new = refresh.new_rows.select(*key, *[
        (F.col(m) if m in refresh.new_rows.columns else F.lit(None).cast(types[m])).alias(f"new_{m}") for m in METRICS]).distinct()
    pairs = stored.join(new.withColumn("_new", F.lit(True)), key, "left")
    same = F.col("_new").isNotNull()
    for metric in METRICS:
        same &= F.col(metric).eqNullSafe(F.col(f"new_{metric}"))
    # The join has put all rows of an ad's day together, so this costs no shuffle.
    settled = F.bool_or(same).over(Window.partitionBy(*key, *METRICS))
    return pairs.withColumn("_settled", settled).filter(~F.col("_settled")).select(
        *ACCOUNT_KEY, "date", "ad_id", *METRICS, *[f"new_{m}" for m in METRICS])


def load_counts(refreshes: dict[str, Refresh], rejections: DataFrame) -> DataFrame:
    """Per routed account: rows stored, after trimming, newly decoded, combined,
    and rejected pages.

    Stored and trimmed counts come from one aggregate of the stored history
    per (account, day), which is small: trimming removes exactly the last
    day's rows of refreshed accounts. Google history keeps repeats, so its
    combined count is trimmed plus new; Meta collapses repeats, so its
    combined count is taken from the refresh result.
    """
    counts = ["existing", "trimmed", "new_rows", "combined", "failed_pages"]
    parts = []
    for platform, r in refreshes.items():
        per_day = r.existing.groupBy(*ACCOUNT_KEY, "date").agg(F.count(F.lit(1)).alias("_n"))
        last = per_day.groupBy(*ACCOUNT_KEY).agg(F.sum("_n").alias("existing"), F.max("date").alias("_last"))
        on_last = per_day.join(last.select(*ACCOUNT_KEY, F.col("_last").alias("date")), [*ACCOUNT_KEY, "date"]) \
            .select(*ACCOUNT_KEY, F.col("_n").alias("_last_n"))
        new = r.new_rows.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("new_rows"))
        acc = (
            r.accounts.select(*ACCOUNT_KEY).withColumn("platform", F.lit(platform))
            .join(last.drop("_last"), ACCOUNT_KEY, "left")
            .join(on_last, ACCOUNT_KEY, "left")
            .join(r.refreshed.withColumn("_refreshed", F.lit(True)), ACCOUNT_KEY, "left")
            .join(new, ACCOUNT_KEY, "left")
            .withColumn("existing", F.coalesce("existing", F.lit(0)))
            .withColumn("new_rows", F.coalesce("new_rows", F.lit(0)))
            .withColumn("trimmed", F.col("existing") - F.when(F.col("_refreshed"), F.coalesce("_last_n", F.lit(0))).otherwise(0))
        )
        if platform == "google":
            acc = acc.withColumn("combined", F.col("trimmed") + F.col("new_rows"))
        else:
            combined = r.result.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("combined"))
            acc = acc.join(combined, ACCOUNT_KEY, "left")
        parts.append(acc.select(*ACCOUNT_KEY, "platform", "existing", "trimmed", "new_rows", "combined"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    failed = rejections.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("failed_pages"))
    return out.join(failed, ACCOUNT_KEY, "left").select(
        *ACCOUNT_KEY, "platform", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
