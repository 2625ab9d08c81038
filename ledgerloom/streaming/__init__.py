"""Streaming jobs that update stored tables incrementally as files arrive.

The effect of a micro-batch depends only on the rows, never on their order, so replaying one after a
restart is idempotent. The stored tables are the only state. Each micro-batch appends only the
affected rows to those tables or to their backlogs.
"""
