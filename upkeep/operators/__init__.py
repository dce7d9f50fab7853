"""Generic DataFrame operators: ranking, keyed updates, upserts and sketches."""
