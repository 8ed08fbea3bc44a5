"""Readers for the stored feeds, the broker topic, the rule table and a generator."""
