"""The twenty numbered reports, by code or by name, and exporting them all."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from mailscope.operators import reports as rp
from mailscope.operators.deliveries import explode_recipients


@dataclass(frozen=True)
class Report:
    code: int
    name: str
    reads: str  # "messages" or "deliveries"
    run: Callable[..., DataFrame]
    zoned: bool


REPORTS: list[Report] = [
    Report(1, "daily_received_per_person", "deliveries", rp.daily_received_per_person, True),
    Report(2, "top_direct_receivers", "messages", rp.top_direct_receivers, False),
    Report(3, "top_broadcast_senders", "messages", rp.top_broadcast_senders, False),
    Report(4, "fastest_responses", "messages", rp.fastest_responses, False),
    Report(5, "daily_volume", "messages", rp.daily_volume, True),
    Report(6, "hourly_volume", "messages", rp.hourly_volume, True),
    Report(7, "daily_direct_sent", "messages", rp.daily_direct_sent, True),
    Report(8, "daily_indirect_sent", "messages", rp.daily_indirect_sent, True),
    Report(9, "hourly_direct_sent", "messages", rp.hourly_direct_sent, True),
    Report(10, "hourly_indirect_sent", "messages", rp.hourly_indirect_sent, True),
    Report(11, "daily_direct_received", "deliveries", rp.daily_direct_received, True),
    Report(12, "daily_indirect_received", "deliveries", rp.daily_indirect_received, True),
    Report(13, "hourly_direct_received", "deliveries", rp.hourly_direct_received, True),
    Report(14, "hourly_indirect_received", "deliveries", rp.hourly_indirect_received, True),
    Report(15, "bcc_counts", "deliveries", rp.bcc_counts, False),
    Report(16, "domain_counts", "deliveries", rp.domain_counts, False),
    Report(17, "top_charsets", "messages", rp.top_charsets, False),
    Report(18, "attachment_counts", "messages", rp.attachment_counts, False),
    Report(19, "top_threads", "messages", rp.top_threads, False),
    Report(20, "top_connections", "deliveries", rp.top_connections, False),
]
_BY_CODE = {r.code: r for r in REPORTS}
_BY_NAME = {r.name: r for r in REPORTS}


def find_report(code_or_name: int | str) -> Report:
    """Look a report up by its number (or its number as text) or its name."""
    key = code_or_name
    if isinstance(key, str) and key.strip().isdigit():
        key = int(key.strip())
    report = _BY_CODE.get(key) if isinstance(key, int) else _BY_NAME.get(str(key).strip())
    if report is None:
        raise KeyError(f"no report {code_or_name!r}; codes are 1 to {len(REPORTS)}")
    return report


def run_report(
    code_or_name: int | str,
    messages: DataFrame,
    deliveries: DataFrame | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Run one numbered report over loaded messages (and, if already built,
    their deliveries)."""
    report = find_report(code_or_name)
    source = messages
    if report.reads == "deliveries":
        source = deliveries if deliveries is not None else explode_recipients(messages)
    return report.run(source, zone) if report.zoned else report.run(source)


def export_reports(
    messages: DataFrame, out_dir: str, fmt: str = "parquet", zone: str = "UTC"
) -> list[tuple[int, str, str]]:
    """Write every numbered report to ``<out_dir>/<code>_<name>``.

    The delivery table is built once and persisted (memory, spilling to disk)
    for the twelve reports that read it, then released. Returns
    (code, name, path) for each written report.
    """
    deliveries = explode_recipients(messages).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for report in REPORTS:
            path = f"{out_dir.rstrip('/')}/{report.code:02d}_{report.name}"
            df = run_report(report.code, messages, deliveries, zone)
            df.write.format(fmt).save(path)
            written.append((report.code, report.name, path))
    finally:
        deliveries.unpersist()
    return written
