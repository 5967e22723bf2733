"""Run one job and store its result as Parquet (the package on the path of a
Spark driver, e.g. under spark-submit or with a local session).

    python -m diskpulse vault_temperature_multi /data/fleet /data/out/temperature

The job reads the tables under the given folder; the result is written to a
new output folder (an existing one is never replaced).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from diskpulse.plans import (
    cleaning,
    corrections,
    failures_ahead,
    fleet,
    fleet_streams,
    messages,
    metrics,
    ranking,
    repair,
    reports,
    streams,
    temperature,
)

# Jobs by name; each takes (spark, tables folder) and returns a DataFrame.
JOBS = {
    "valid_timestamps": cleaning.valid_timestamps,
    "valid_identifiers": cleaning.valid_identifiers,
    "required_fields": cleaning.required_fields,
    "clean_readings": cleaning.clean_readings,
    "vault_range": cleaning.vault_range,
    "failed_disks": cleaning.failed_disks,
    "vault_temperature_1d": temperature.vault_temperature_1d,
    "vault_temperature_3d": temperature.vault_temperature_3d,
    "vault_temperature_23d": temperature.vault_temperature_23d,
    "vault_temperature_all": temperature.vault_temperature_all,
    "vault_temperature_multi": temperature.vault_temperature_multi,
    "vault_temperature_from_daily": temperature.vault_temperature_from_daily,
    "vault_temperature_by_model": temperature.vault_temperature_by_model,
    "daily_failures": ranking.daily_failures,
    "peak_daily_failures": ranking.peak_daily_failures,
    "failure_ranking_1d": ranking.failure_ranking_1d,
    "failure_ranking_3d": ranking.failure_ranking_3d,
    "failure_ranking_23d": ranking.failure_ranking_23d,
    "failure_ranking_all": ranking.failure_ranking_all,
    "failure_ranking_multi": ranking.failure_ranking_multi,
    "failure_ranking_long": ranking.failure_ranking_long,
    "failure_ranking_from_daily": ranking.failure_ranking_from_daily,
    "raw_message_decode": messages.raw_message_decode,
    "clean_disk_messages": messages.clean_disk_messages,
    "rejected_messages": messages.rejected_messages,
    "repaired_readings": repair.repaired_readings,
    "decode_clean_messages": messages.decode_clean_messages,
    "vault_temperature_messages": messages.vault_temperature_messages,
    "failure_ranking_messages": messages.failure_ranking_messages,
    "vault_temperature_precleaned": messages.vault_temperature_precleaned,
    "failure_ranking_precleaned": messages.failure_ranking_precleaned,
    "replay_readings": messages.replay_readings,
    "raw_json_roundtrip": messages.raw_json_roundtrip,
    "clean_json_roundtrip": messages.clean_json_roundtrip,
    "csv_roundtrip": messages.csv_roundtrip,
    "export_temperature_csv": reports.export_temperature_csv,
    "export_ranking_csv": reports.export_ranking_csv,
    "failure_ranking_wide": reports.failure_ranking_wide,
    "result_json_encode": reports.result_json_encode,
    "result_csv_roundtrip": reports.result_csv_roundtrip,
    "readings_to_reports": reports.readings_to_reports,
    "latency_rollup": metrics.latency_rollup,
    "throughput_rollup": metrics.throughput_rollup,
    "vault_failure_rate_daily": fleet.vault_failure_rate_daily,
    "disk_temperature_outliers": fleet.disk_temperature_outliers,
    "drive_life_table": fleet.drive_life_table,
    "failure_precursors": failures_ahead.failure_precursors,
    "disk_failure_risk": failures_ahead.disk_failure_risk,
    "late_row_corrections": corrections.late_row_corrections,
    "stream_silent_disks": streams.stream_silent_disks,
    "stream_disks_out": fleet_streams.stream_disks_out,
    "stream_readings_table": fleet_streams.stream_readings_table,
    "stream_vault_temperature": streams.stream_vault_temperature,
    "stream_failure_ranking": streams.stream_failure_ranking,
    "stream_vault_temperature_precleaned": streams.stream_vault_temperature_precleaned,
    "stream_failure_ranking_precleaned": streams.stream_failure_ranking_precleaned,
    "stream_late_rows": streams.stream_late_rows,
    "stream_late_rows_precleaned": streams.stream_late_rows_precleaned,
    "stream_clean_disk_messages": streams.stream_clean_disk_messages,
    "stream_two_hop_temperature": streams.stream_two_hop_temperature,
    "stream_two_hop_ranking": streams.stream_two_hop_ranking,
    "stream_export_reports": streams.stream_export_reports,
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print("usage: diskpulse <job> <tables folder> <new output folder>", file=sys.stderr)
        print("jobs: " + ", ".join(sorted(JOBS)), file=sys.stderr)
        return 2
    job, base_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"diskpulse {job}").getOrCreate()
    JOBS[job](spark, base_dir).write.mode("errorifexists").parquet(out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
