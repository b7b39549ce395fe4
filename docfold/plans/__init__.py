"""Named jobs over a catalog folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the tables as ``<name>.parquet``. Jobs that
write (index rebuilds, syncs, exports, streams) write into a fresh folder
under the session's shared folder and return what they wrote, read back.
"""
