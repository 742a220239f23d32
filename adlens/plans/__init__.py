"""Jobs: operators wired to readers and writers.

Each job reads raw logs under their declared schemas, runs one lazy plan
and writes its result (and any side outputs) to the folders it is given.
"""
