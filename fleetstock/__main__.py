"""Command line: run a job or write a report over a data folder.

    spark-submit -m fleetstock nightly --data /data/fleet
    python -m fleetstock report replenishment_needs --data /data/fleet --out /data/out/needs

Jobs publish under ``spark.checkpoint.dir`` (or ``--state``); reports are
written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from fleetstock import config
from fleetstock.plans import aging, details, jobs, replenishment, search, store
from fleetstock.session import build_session

JOBS = {
    "nightly": jobs.run_nightly_inventory,
    "log-refresh": jobs.run_replenishment_log_refresh,
    "refill-orders": jobs.run_replenishment_orders,
    "aging": jobs.run_aged_stock_billing,
    "completion": jobs.run_spare_completion,
    "receive": jobs.run_receive_replenishment,
    "relink": jobs.run_relink_store_units,
    "intake": store.run_store_intake,
}

REPORTS = {
    "stock_on_hand": replenishment.stock_on_hand,
    "replenishment_needs": replenishment.replenishment_needs,
    "stock_position_report": replenishment.stock_position_report,
    "preferred_offer": replenishment.preferred_offer,
    "aged_stock": aging.aged_stock,
    "installment_terms": aging.installment_terms,
    "order_search": search.order_search,
    "order_charge_totals": search.order_charge_totals,
    "spare_service_details": details.spare_service_details,
    "item_charge_totals": details.item_charge_totals,
    "intake_validation": store.intake_validation,
    "unlinked_store_units": store.unlinked_store_units,
    "store_serial_conflicts": store.store_serial_conflicts,
    "order_device_audit": store.order_device_audit,
    "billing_coverage": store.billing_coverage,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetstock", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in JOBS:
        p = sub.add_parser(name, help=f"run the {name} job")
        p.add_argument("--data", required=True, help="folder holding the input tables")
        p.add_argument("--state", help="state folder of earlier runs (default: a new folder under spark.checkpoint.dir)")
        if name not in ("relink",):
            p.add_argument("--as-of", default=config.DEFAULT_AS_OF.isoformat(), help="evaluation time")
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(getattr(args, "master", None))
    if args.command == "report":
        REPORTS[args.name](spark, args.data).write.mode("errorifexists").parquet(args.out)
        return
    kwargs = {}
    if hasattr(args, "as_of"):
        kwargs["as_of"] = _dt.datetime.fromisoformat(args.as_of)
    result = JOBS[args.command](spark, args.data, args.state, **kwargs)
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
