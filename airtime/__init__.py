"""airtime: a Spark job library for reconciling TV broadcast listings.

Stored TV-guide pages become raw listings; raw listings are routed to sport
domains, resolved through many-to-many alias tables and kept as daily
snapshots; the last three snapshots give a change set; changes are matched to
an event catalog and turned into broadcast updates and audit rows.  Every
stage is a DataFrame-to-DataFrame function, so one job covers all sports and
all days.
"""

from airtime.sources.tables import TableSet, read_table

__all__ = ["TableSet", "read_table"]
