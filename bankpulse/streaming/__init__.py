"""Continuously maintained tables: milestones from an event stream and merged ledger batches."""
