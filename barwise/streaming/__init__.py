"""Streaming jobs that incrementally update tables as new input files arrive.

Each job processes all available data, stops, and returns its output table. Rerunning with the
same ``output_dir`` resumes from the checkpoint, including after a crash. ``files_per_batch``
limits the micro-batch size, and ``poll_seconds`` keeps the job running.

Bars can be corrected days or years later, so no job uses a watermark or drops late data. State is
instead stored per ticker, bounded by the number of calendar dates, or in the output table itself.

``sql/`` contains a DuckDB reference query for each final table, which the tests compare against.
"""
