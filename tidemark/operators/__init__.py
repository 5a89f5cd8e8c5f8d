"""DataFrame -> DataFrame building blocks.

``log``        log coordinates, tombstones, offset ranges and progress marks
``envelope``   change envelopes, applicability rules and rejects
``merge``      latest record per key and keyed merges
``evolution``  mirrored-table specs and schema evolution
``mirror``     current state of a mirror from its change records
``sequence``   ordered numbering within keys that tolerates hot keys
``trips``      trip parsing, typing, cleaning, deduplication and gold
``dimension``  size-checked broadcast of lookups
``health``     monitoring figures, alerts and episodes
``reconcile``  row-level comparison of a mirror with its source
"""
