"""Detect new job postings in recurring batches.

A *run* executes a grid of searches, cleans the results into a *batch*, and *reports* the postings
whose URL is not in the *ledger* of seen URLs. Those URLs are then added to the ledger.
"""

__version__ = "0.1.0"
