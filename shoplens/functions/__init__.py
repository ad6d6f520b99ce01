"""Reusable column expressions: missing-value tokens, numeric patterns, fold keys, price tiers."""
