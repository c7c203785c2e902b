"""Command line: ``python -m cellguard migrate --source DIR --warehouse DIR [options]``.

The same entry point serves manual runs, reruns and a nightly schedule
(cron or any orchestrator); the AES key is read from an environment variable
so it never appears on the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from cellguard.functions.ciphers import MockCipher, cipher_named
from cellguard.plans.migration import MigrationOptions, run_migration
from cellguard.plans.store import TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellguard")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("migrate", help="protect every active table of the control table")
    run.add_argument("--source", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--warehouse", required=True, help="folder for published versions and the ledger")
    run.add_argument("--cipher", default="aes_gcm", choices=["mock", "aes_ecb", "aes_gcm"])
    run.add_argument("--key-env", default="CELLGUARD_KEY", help="environment variable holding the AES key")
    run.add_argument("--table", action="append", help="limit the run to this table (repeatable)")
    run.add_argument("--dry-run", action="store_true")
    run.add_argument("--backup", action="store_true", help="keep originals in <column>_bak")
    run.add_argument("--rerun", action="store_true", help="label the run as a restart in the ledger")
    run.add_argument(
        "--shape-only",
        action="store_true",
        help="judge protected cells by prefix and shape alone (default for AES also tries decryption)",
    )
    args = parser.parse_args(argv)

    cipher = MockCipher() if args.cipher == "mock" else cipher_named(args.cipher, os.environ[args.key_env])
    spark = SparkSession.builder.appName("cellguard-migrate").getOrCreate()
    opts = MigrationOptions(
        cipher=cipher,
        dry_run=args.dry_run,
        backup=args.backup,
        rerun=args.rerun,
        tables=args.table,
        recognise_own=args.cipher != "mock" and not args.shape_only,
    )
    steps = run_migration(TableStore(spark, args.source, args.warehouse), opts).collect()
    for step in steps:
        print("\t".join(str(v) for v in step))
    # A failed table fails the command, so a scheduler sees it.
    return 1 if any(s["status"] != "COMPLETE" for s in steps) else 0


if __name__ == "__main__":
    sys.exit(main())
