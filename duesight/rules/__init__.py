"""Outcome vocabulary: free-text classification rules, label aliases and label ranks."""
