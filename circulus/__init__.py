"""circulus: library-activity analytics on Apache Spark.

Loans, holds, memberships, catalogue records, public computer sessions and
gate counts of a lending library become coded fact tables and reports:
activity trends, occupancy, audience profiles, collection scorecards,
national-survey returns, record matching and data-quality worklists.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation that takes
its dates, code lists and rules as parameters.  Nothing reads the wall clock:
an ``as_of`` date stands for "today".
"""

__version__ = "0.1.0"
