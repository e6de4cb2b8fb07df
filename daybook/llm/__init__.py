"""Prepare training data for language models: filtering, deduplication, mixing and tokenization.

Document operators return one row per input row, with their output columns added. An output column
replaces any input column of the same name; all others pass through. Nothing else in the library
imports this subpackage.
"""
