"""Structured Streaming jobs over rating messages and catalogue deliveries.

Every job writes through ``foreachBatch`` into tables keyed by the micro-batch id, so a
batch that is replayed after a failure overwrites its own earlier attempt: restarting from
the checkpoint loses nothing and applies nothing twice.
"""
