"""Bulk corrections of staff, warehouse managers and customer sellers.

Each job returns the new state of the table it corrects (the key and the
corrected columns) and leaves its input unchanged; ``publish_correction`` from
``shopfloor.plans.corrections.writing`` writes the whole table as a new version.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import BILLED, in_year
from shopfloor.operators.allocation import least_loaded, least_loaded_overall
from shopfloor.operators.ranking import numbered, winner, winner_expr
from shopfloor.operators.running import running_total
from shopfloor.session import cut_lineage
from shopfloor.sources import Tables, table_operator


def _root_choice(emps: DataFrame) -> DataFrame:
    """One-row frame with the chosen root: the best-paid bossless employee,
    then the earliest hired, then the lowest id."""
    return emps.filter(F.col("boss_id").isNull()).agg(
        F.min_by(
            "employee_id", F.struct(-F.col("salary"), F.col("hire_date"), F.col("employee_id"))
        ).alias("root_id"),
        F.count(F.lit(1)).alias("bossless_before"),
    )


def bossless_count(m: Tables) -> DataFrame:
    """How many employees have no boss (one row: bossless)."""
    return m.employees.filter(F.col("boss_id").isNull()).agg(F.count(F.lit(1)).alias("bossless"))


@table_operator
def repair_single_root(m: Tables) -> DataFrame:
    """Make the reporting tree have one head: the best-paid bossless employee
    becomes the boss of every other bossless employee.  Idempotent."""
    emps = m.employees.select("employee_id", "boss_id", "salary", "hire_date")
    root = _root_choice(emps).select("root_id").scalar()
    return emps.select(
        "employee_id",
        F.when(F.col("boss_id").isNull() & (F.col("employee_id") != root), root)
        .otherwise(F.col("boss_id"))
        .cast("bigint")
        .alias("boss_id"),
    )


@table_operator
def annual_commission_update(m: Tables) -> DataFrame:
    """Each employee's commission becomes what they billed in the data's last
    year; the top seller (ties to the lowest id) is flagged."""
    last = m.last_year()
    billed = (
        m.invoices.filter(in_year("invoice_date", last) & F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("employee_id"))
        .agg(F.sum("total").alias("billed"))
    )
    rows = m.employees.select("employee_id").join(billed, "employee_id", "left")
    top = rows.filter(F.col("billed").isNotNull()).select(winner_expr("employee_id", "billed")).scalar()
    return rows.select(
        "employee_id",
        F.coalesce("billed", F.lit(0)).cast(BILLED).alias("commission"),
        F.coalesce(F.col("employee_id") == top, F.lit(False)).alias("is_top"),
    )


@table_operator
def monthly_commission_update(m: Tables, year: int = 2012, month: int = 12, min_products: int = 50) -> DataFrame:
    """Commission for a month: 5% of the seller's billing, or 8% when their lines
    that month hold at least ``min_products`` distinct products.  Employees who
    did not sell that month keep their stored commission."""
    in_month = in_year("invoice_date", year) & (F.month("invoice_date") == month)
    billed = (
        m.invoices.filter(in_month & F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("employee_id"))
        .agg(F.sum("total").alias("_billed"))
    )
    variety = (
        m.sales.filter(in_month & F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("employee_id"))
        .agg(F.count_distinct("product_id").alias("_products"))
    )
    rate = F.when(F.coalesce(F.col("_products"), F.lit(0)) >= min_products, F.lit(0.08)).otherwise(F.lit(0.05))
    new = F.col("_billed") * rate.cast("decimal(3,2)")
    return (
        m.employees.select("employee_id", "commission")
        .join(billed, "employee_id", "left")
        .join(variety, "employee_id", "left")
        .select(
            "employee_id",
            F.when(F.col("_billed").isNotNull(), new).otherwise(F.col("commission")).cast("decimal(38,4)").alias("commission"),
        )
    )


def _employee_zones(m: Tables) -> DataFrame:
    return m.employees.select("employee_id", "department_id").join(
        m.fixed("departments").select("department_id", "zone_id"), "department_id"
    ).select("employee_id", "zone_id")


@table_operator
def reassign_managers_by_zone(m: Tables) -> DataFrame:
    """Each warehouse whose manager works in another zone gets the employee of
    its own zone managing fewest warehouses at that moment (warehouses handled
    in id order, ties to the lowest employee id).  Warehouses without such a
    candidate keep their manager."""
    zones = _employee_zones(m)
    wh = m.fixed("warehouses").select("warehouse_id", "manager_id", "zone_id")
    manager_zone = zones.select(F.col("employee_id").alias("manager_id"), F.col("zone_id").alias("_mzone"))
    staffed = zones.select("zone_id").distinct().withColumn("_staffed", F.lit(True))
    flagged = (
        wh.join(manager_zone, "manager_id", "left")
        .join(staffed, "zone_id", "left")
        .withColumn(
            "_move",
            F.coalesce((F.col("_mzone") != F.col("zone_id")) & F.col("_staffed"), F.lit(False)),
        )
    )
    kept = flagged.filter(~F.col("_move"))
    loads = (
        zones.join(
            kept.filter(F.col("manager_id").isNotNull())
            .groupBy(F.col("manager_id").alias("employee_id"))
            .agg(F.count(F.lit(1)).alias("_load")),
            "employee_id",
            "left",
        )
        .withColumn("_load", F.coalesce("_load", F.lit(0)))
    )
    moved = least_loaded(
        flagged.filter(F.col("_move")).select("warehouse_id", "zone_id"),
        loads,
        "zone_id",
        [F.col("warehouse_id")],
        "employee_id",
        "_load",
    )
    return kept.select("warehouse_id", "manager_id").unionByName(
        moved.select("warehouse_id", F.col("employee_id").alias("manager_id"))
    )


@table_operator
def spread_warehouse_managers(m: Tables) -> DataFrame:
    """Deal all warehouses evenly, in id order, to the employees who are neither
    anyone's boss nor any customer's seller (in id order, round robin)."""
    bosses = m.employees.filter(F.col("boss_id").isNotNull()).select(F.col("boss_id").alias("employee_id"))
    sellers = m.customers.filter(F.col("seller_id").isNotNull()).select(F.col("seller_id").alias("employee_id"))
    eligible = (
        m.employees.select("employee_id")
        .join(bosses, "employee_id", "left_anti")
        .join(sellers, "employee_id", "left_anti")
    )
    n = eligible.select(F.count(F.lit(1))).scalar()
    dealt = numbered(eligible, [F.col("employee_id")], "_e").select(
        (F.col("_e") - 1).alias("_slot"), F.col("employee_id").alias("_new")
    )
    wh = numbered(m.fixed("warehouses").select("warehouse_id", "manager_id"), [F.col("warehouse_id")], "_w")
    return (
        wh.withColumn("_slot", F.when(n > 0, F.pmod(F.col("_w") - 1, n)))
        .join(dealt, "_slot", "left")
        .select("warehouse_id", F.coalesce("_new", "manager_id").cast("bigint").alias("manager_id"))
    )


@table_operator
def reassign_customer_sellers(m: Tables) -> DataFrame:
    """Each customer's seller becomes the seller who issued them most invoices
    (ties to the lowest id); customers without invoices get the seller with the
    highest all-time billing."""
    inv = m.invoices.filter(F.col("seller_id").isNotNull())
    usual = winner(
        inv.groupBy("customer_id", "seller_id").agg(F.count(F.lit(1)).alias("_n")),
        ["customer_id"],
        "seller_id",
        "_n",
        name="_usual",
    )
    best = (
        inv.groupBy("seller_id")
        .agg(F.sum("total").alias("_billed"))
        .select(winner_expr("seller_id", "_billed"))
        .scalar()
    )
    return m.customers.select("customer_id").join(usual, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("_usual"), best).cast("bigint").alias("seller_id")
    )


def _judge_teams(reports: DataFrame, cap: int) -> tuple[DataFrame, DataFrame]:
    """Decide bottom-up which ``reports`` (employee_id, boss_id, changed) stay with their boss.

    A boss is decided once the teams of all direct reports are, so a round
    handles a whole layer of the tree.  Returns the reports that must leave with
    the size of their ``team`` (themselves included), and every decided boss
    with theirs.  Reports on a cycle are never decided and stay.
    """
    bosses = reports.select(F.col("boss_id").alias("employee_id")).distinct().withColumn("_leads", F.lit(True))
    pending = cut_lineage(
        reports.join(bosses, "employee_id", "left").withColumn("team", F.when(F.col("_leads").isNull(), F.lit(1).cast("long"))).drop("_leads")
    )
    leaving, teams = [], []
    while True:
        waiting = pending.filter(F.col("team").isNull()).select("boss_id").distinct()
        ready = pending.join(waiting, "boss_id", "left_anti").withColumn("_block", F.floor(F.col("employee_id") / 100_000))
        total = running_total(ready, ["boss_id"], [["changed"], ["_block"], ["employee_id"]], "team", "_total")
        judged = cut_lineage(total.withColumn("stays", ~F.col("changed") | (F.col("_total") <= cap)).drop("_total", "_block"))
        leaving.append(judged.filter(~F.col("stays")).select("employee_id", "team"))
        sizes = judged.groupBy(F.col("boss_id").alias("employee_id")).agg(
            (1 + F.coalesce(F.sum(F.when(F.col("stays"), F.col("team"))), F.lit(0))).alias("_team")
        )
        teams.append(sizes.withColumnRenamed("_team", "team"))
        if judged.isEmpty():
            return functools.reduce(DataFrame.unionByName, leaving), functools.reduce(DataFrame.unionByName, teams)
        pending = cut_lineage(
            pending.join(waiting, "boss_id", "left_semi")
            .join(sizes, "employee_id", "left")
            .select("employee_id", "boss_id", "changed", F.coalesce("team", "_team").alias("team"))
        )


def limit_span_of_control(employees: DataFrame, changes: DataFrame, cap: int = 20) -> DataFrame:
    """Apply proposed (employee_id, boss_id) moves or hires while keeping every
    non-root boss at no more than ``cap`` reports, direct and indirect.

    Under each boss, the unchanged reports stay with their teams; the changed
    ones stay in employee id order as long as all teams so far fit the cap.
    The others move with their team, larger teams first, then in employee id
    order, to the boss with fewest reports that has room for the team (ties to
    the lowest id), else to the root (the bossless employee with the lowest
    id).  Only bosses right below the root are considered: further down, a team
    would also count for every boss above.  Returns the new (employee_id,
    boss_id, moved) snapshot.
    """
    proposal = changes.select("employee_id", F.col("boss_id").alias("_proposed")).dropDuplicates(["employee_id"])
    state = cut_lineage(
        employees.select("employee_id", "boss_id")
        .distinct()
        .join(proposal, "employee_id", "full")
        .select(
            "employee_id",
            F.coalesce("_proposed", "boss_id").alias("boss_id"),
            F.col("_proposed").isNotNull().alias("changed"),
        )
    )
    root = F.lit(state.filter(F.col("boss_id").isNull()).agg(F.min("employee_id")).first()[0]).cast("long")
    below_root = F.col("boss_id").eqNullSafe(root)
    leaving, teams = _judge_teams(state.filter(F.col("boss_id").isNotNull() & ~below_root), cap)
    leaving = cut_lineage(leaving)
    loads = cut_lineage(
        state.filter(below_root)
        .join(teams, "employee_id")
        .select(F.col("employee_id").alias("candidate"), (F.col("team") - 1).alias("_load"))
    )
    placed = []
    # A team that leaves has at most cap + 1 members unless it was too large before.
    sizes = leaving.filter(F.col("team") <= cap).select("team").distinct().orderBy(F.desc("team")).collect()
    for (size,) in sizes:
        room = loads.filter(F.col("_load") + size <= cap)
        if room.isEmpty():
            continue
        found = least_loaded_overall(
            leaving.filter(F.col("team") == size).select("employee_id"), room, [F.col("employee_id")], "candidate", "_load", cap, size
        )
        found = cut_lineage(found.filter(F.col("candidate").isNotNull()))
        placed.append(found.select("employee_id", "candidate"))
        added = found.groupBy("candidate").agg((F.count(F.lit(1)) * size).alias("_added"))
        loads = cut_lineage(
            loads.join(added, "candidate", "left").select("candidate", (F.col("_load") + F.coalesce("_added", F.lit(0))).alias("_load"))
        )
    moved = leaving.select("employee_id", F.lit(True).alias("moved"), root.alias("_to"))
    if placed:
        moved = moved.join(functools.reduce(DataFrame.unionByName, placed), "employee_id", "left").select(
            "employee_id", "moved", F.coalesce("candidate", "_to").alias("_to")
        )
    return state.join(moved, "employee_id", "left").select(
        "employee_id",
        F.when(F.col("moved"), F.col("_to")).otherwise(F.col("boss_id")).alias("boss_id"),
        F.coalesce("moved", F.lit(False)).alias("moved"),
    )
