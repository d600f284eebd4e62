"""Command line: build and store the journey of a claims folder, with its quality reports.

    python -m claimpath --data /data/claims --out /warehouse/nbrx/run-01 \\
        --tracker /warehouse/nbrx/qc_tracker [--basket ALDORIN BRENTAVO ...] [--final-only]

Writes ``nbrx_journey`` (and with ``--keep-steps`` the nine step tables)
under ``--out``, appends the step counts to the tracker, and writes the
grain check and stage distribution next to the journey.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from claimpath.config import DISTRIBUTION_REJECT_CODES
from claimpath.operators import quality
from claimpath.operators.build import build_journey
from claimpath.plans.study import STUDY_BASKET, study_config
from claimpath.sources.tables import catalog_sources, load_sources


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimpath", description=__doc__.splitlines()[0])
    inputs = parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--data", help="folder of <table>.parquet inputs")
    inputs.add_argument("--database", help="catalog database that holds the input tables")
    parser.add_argument("--out", required=True, help="new folder for this build's tables")
    parser.add_argument("--tracker", required=True, help="tracker table, appended to")
    parser.add_argument("--basket", nargs="+", default=list(STUDY_BASKET))
    parser.add_argument("--product-col", default="product_group")
    parser.add_argument("--class-products", nargs="+", help="products of the class, if not the basket")
    parser.add_argument("--class-where", help="condition on the product table that adds to the class")
    parser.add_argument("--final-only", action="store_true")
    parser.add_argument("--exclude-distribution-rejects", action="store_true")
    parser.add_argument("--keep-steps", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("claimpath").getOrCreate()
    cfg = study_config(
        basket=tuple(args.basket), product_col=args.product_col, final_only=args.final_only,
        class_basket=args.class_products, class_where=args.class_where,
        exclude_rx_rejects=DISTRIBUTION_REJECT_CODES if args.exclude_distribution_rejects else ())
    src = load_sources(spark, args.data) if args.data else catalog_sources(spark, args.database)
    build = build_journey(spark, src, cfg, args.out, args.tracker,
                          keep_steps=args.keep_steps)
    stored = spark.read.parquet(build.journey_path)
    quality.grain_check(stored, cfg).write.parquet(f"{args.out}/qc_grain_check")
    quality.stage_distribution(stored).write.parquet(f"{args.out}/qc_stage_distribution")
    quality.read_tracker(spark, args.tracker).show(50, truncate=False)


if __name__ == "__main__":
    main()
