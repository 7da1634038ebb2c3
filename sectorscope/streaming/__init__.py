"""Streaming jobs that incrementally update warehouse tables as input files arrive.

Each job processes the data that has arrived since its last run, then stops; its offsets and state
are stored in the warehouse. Quarters and reports can arrive years late, so no job uses a watermark,
and no result depends on arrival order or batch boundaries. Run the jobs with the RocksDB state
store, as configured by `session.build_session`.
"""
