"""Structured Streaming jobs over arriving trips and landing trip files.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` in a way that replaying a batch (after a crash or restart)
overwrites exactly what that batch wrote, so results are exactly-once.
"""
