"""toolcrib: equipment lending, custody and catalog jobs on Spark.

The package turns an item catalog (``tools``), a roster (``users``), a ledger of
check-outs and check-ins (``ledger``) and a few change tables into the answers a
tool crib needs: what is available, who holds what, what happened recently, and
what a batch of lending clicks or catalog edits does to the snapshots. Every job
is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["session", "schemas"]
