"""Sales loaded month by month as they arrive.

A delivery is all invoices that were loaded in one calendar month (UTC), with
their lines.  It goes into the sales tables and the logs in one commit, so that
an interrupted or repeated load leaves them consistent.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import period
from shopfloor.plans.corrections.lines import orphan_invoice_lines
from shopfloor.plans.rules.logs import coupon_eligibility, invoice_validation_log
from shopfloor.sources import INVOICE_KEY, Tables, revenue_of, table_operator
from shopfloor.sources.commits import commit
from shopfloor.sources.snapshots import publish


@table_operator
def monthly_deliveries(m: Tables) -> DataFrame:
    """What each delivery brings, one row for each: ``delivery`` (yyyymm of loading), its distinct
    ``invoices`` and ``lines``, their ``revenue``, the ``invalid`` invoices, and
    ``restated_from``, the first month (yyyymm) whose reports it changes."""
    sold = m.sales.groupBy(*INVOICE_KEY).agg(F.count(F.lit(1)).alias("_lines"), revenue_of().alias("_revenue"))
    log = invoice_validation_log(m).select(*INVOICE_KEY, "status")
    invoices = m.invoices_with("invoice_date", "loaded_at").join(sold, INVOICE_KEY, "left").join(log, INVOICE_KEY)
    return invoices.groupBy(period("loaded_at").alias("delivery")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.min(period("invoice_date")).alias("restated_from"),
    )


def load_delivery(m: Tables, delivery: int, root: str) -> bool:
    """Add the delivery of the month ``delivery`` (yyyymm) to ``invoices``, ``invoice_lines`` and the logs
    ``invoice_validation_log`` and ``coupon_eligibility`` under ``root``; False if it is there already."""
    start = dt.datetime(delivery // 100, delivery % 100, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    arrived = m.raw("invoices").filter((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
    part = m.with_table("invoices", arrived)
    frames = {
        "invoices": part.invoices,
        "invoice_lines": part.lines.join(part.invoices.select(*INVOICE_KEY), INVOICE_KEY, "left_semi"),
        "invoice_validation_log": invoice_validation_log(part),
        "coupon_eligibility": coupon_eligibility(part),
    }
    return commit(frames, root, delivery)


def load_deliveries(m: Tables, root: str) -> list[int]:
    """Load every delivery that is not yet under ``root``, oldest first, and return their months.

    Lines whose invoice doesn't exist belong to no delivery; they are published
    under ``root/quarantine``, in place of those of earlier loads.
    """
    months = sorted(r[0] for r in m.raw("invoices").select(period("loaded_at")).distinct().collect())
    loaded = [month for month in months if load_delivery(m, month, root)]
    publish(orphan_invoice_lines(m), os.path.join(root, "quarantine"))
    return loaded
