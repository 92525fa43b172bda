"""Reducing append-only change logs to current state.

A staging log holds every version of every entity as loaded. The current
state of an entity is its latest version: greatest change time, then
greatest load time. Ties with different payloads are all kept, exact
repeats collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave.operators.numbering import ordered_steps


def latest_versions(
    log: DataFrame,
    keys: Sequence[str],
    output: Sequence[str],
    changed: str = "date_modify",
    loaded: str = "insert_date",
) -> DataFrame:
    """Distinct ``output`` rows among each entity's latest versions.

    Rows with a NULL key or change time never count. ``rank() == 1`` lets
    Catalyst insert a partial ``WindowGroupLimit`` before the shuffle, so a
    hot entity is cut down to its top versions on the map side; the final
    ``distinct`` reuses the window's partitioning (its keys are a subset of
    ``output``), so the plan has a single exchange.
    """
    present = log
    for c in (*keys, changed):
        present = present.filter(F.col(c).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(changed).desc(), F.col(loaded).desc_nulls_last())
    return (
        present.withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .select(*output)
        .distinct()
    )


def latest_versions_independent_max(
    log: DataFrame,
    keys: Sequence[str],
    output: Sequence[str],
    changed: str = "date_modify",
    loaded: str = "insert_date",
) -> DataFrame:
    """The stricter rule: a version survives only if it holds both the greatest
    change time and the greatest load time of its key, each taken on its own.

    An entity whose newest version was loaded before an older replay has no
    row. Only the versions with the greatest change time, to which ``rank() == 1`` cuts
    each entity before the shuffle, meet the greatest load times.
    """
    by_key = Window.partitionBy(*keys)
    present = log
    for c in (*keys, changed):
        present = present.filter(F.col(c).isNotNull())
    newest = present.withColumn("_rank", F.rank().over(by_key.orderBy(F.col(changed).desc()))).filter("_rank = 1")
    loads = log.groupBy(*keys).agg(F.max(loaded).alias("_max_loaded"))
    return newest.join(loads, list(keys)).filter(F.col(loaded) == F.col("_max_loaded")).select(*output).distinct()


def version_maxima(
    log: DataFrame, keys: Sequence[str], changed: str = "date_modify", loaded: str = "insert_date"
) -> DataFrame:
    """Per entity: greatest change time, greatest load time, version count and
    whether one version holds both maxima. One aggregation, partial on the
    map side."""
    present = log
    for c in keys:
        present = present.filter(F.col(c).isNotNull())
    # max(struct(changed, loaded)) is the latest version by change time, then
    # load time; structs with a NULL change time sort first.
    top = F.max(F.struct(F.col(changed).alias("c"), F.col(loaded).alias("l")))
    agg = present.groupBy(*keys).agg(
        F.max(changed).alias("max_date_modify"),
        F.max(loaded).alias("max_insert_date"),
        F.count(F.lit(1)).alias("versions"),
        top.alias("_top"),
    )
    consistent = (
        F.col("max_date_modify").isNotNull()
        & F.col("_top.l").isNotNull()
        & (F.col("_top.l") == F.col("max_insert_date"))
    )
    return agg.select(
        *keys, "max_date_modify", "max_insert_date", "versions",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def distinct_events(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct events over ``columns``; the load time is left out, so an event
    re-read on several runs appears once (NULLs compare equal)."""
    return log.select(*columns).distinct()


def upsert_latest(
    current: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    output: Sequence[str],
    changed: str = "date_modify",
    loaded: str = "insert_date",
) -> DataFrame:
    """Merge a batch of versions into a stored current-state table.

    ``current`` keeps each row's load time, so a stored row ranks with the
    time it was loaded and a replayed older version in the batch changes
    nothing. The result equals a rebuild from the whole log, because the
    latest-version rule is associative.
    """
    cols = [*output, loaded] if loaded not in output else list(output)
    merged = current.select(*cols).unionByName(batch.select(*cols))
    return latest_versions(merged, keys, cols, changed, loaded)


def stage_transitions(events: DataFrame) -> DataFrame:
    """Each deal's stage path: every distinct event with the stage it left.

    Events of a deal ``(project_id, owner_id)`` are ordered by created time,
    then event id; the remaining columns only make the order total. The
    steps are computed without gathering a deal's events in one task.
    """
    order = ["created_time", "id", "type_id", "category_id", "stage_semantic_id", "stage_id"]
    steps = ordered_steps(
        events.filter(F.col("created_time").isNotNull()), ["project_id", "owner_id"],
        [F.col(c).asc_nulls_first() for c in order], "stage_id", "step", "from_stage_id",
    )
    return steps.select("project_id", "owner_id", "id", "created_time", "stage_id", "from_stage_id", "step")


def stage_names(deals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Attach the readable stage name from the tenant's status dictionary.

    Funnel 0 (or none) uses entity ``DEAL_STAGE``, funnel N
    ``DEAL_STAGE_N``. When a dictionary repeats a status, the most recently
    loaded entry wins, then the smallest id. The dictionary is small and of
    fixed size per tenant, so the planner may broadcast it.
    """
    w = Window.partitionBy("project_id", "entity_id", "status_id").orderBy(
        F.col("insert_date").desc_nulls_last(), F.col("id").asc_nulls_last()
    )
    names = (
        statuses.withColumn("_n", F.row_number().over(w))
        .filter("_n = 1")
        .select(
            F.col("project_id").alias("_p"), F.col("entity_id").alias("_e"),
            F.col("status_id").alias("_s"), F.col("name").alias("stage_name"),
        )
    )
    entity = F.when(
        F.col("category_id").isNull() | (F.col("category_id") == "0"), F.lit("DEAL_STAGE")
    ).otherwise(F.concat(F.lit("DEAL_STAGE_"), F.col("category_id")))
    cond = (
        (F.col("project_id") == F.col("_p")) & (F.col("_e") == entity) & (F.col("stage_id") == F.col("_s"))
    )
    return deals.join(names, cond, "left").drop("_p", "_e", "_s")


def with_source_leads(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Join current deals to the current state of their source lead.

    Deals without a lead id take no part in the join: in a sort-merge join
    all NULL keys would land in one task.
    """
    lead_side = leads.select(
        F.col("project_id").alias("_lp"), F.col("id").alias("_lid"),
        F.col("status_id").alias("lead_status_id"),
        F.col("utm_source").alias("lead_utm_source"),
        F.col("date_create").alias("lead_date_create"),
    )
    out = ["id", "project_id", "stage_id", "opportunity", "utm_source", "lead_id",
           "lead_status_id", "lead_utm_source", "lead_date_create"]
    with_lead = deals.filter(F.col("lead_id").isNotNull())
    joined = with_lead.join(
        lead_side,
        (F.col("project_id") == F.col("_lp")) & (F.col("lead_id") == F.col("_lid")),
        "left",
    ).select(*out)
    without = deals.filter(F.col("lead_id").isNull()).select(
        "id", "project_id", "stage_id", "opportunity", "utm_source", "lead_id",
        F.lit(None).cast("string").alias("lead_status_id"),
        F.lit(None).cast("string").alias("lead_utm_source"),
        F.lit(None).cast("timestamp_ntz").alias("lead_date_create"),
    )
    return joined.unionByName(without)
