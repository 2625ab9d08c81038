"""Serving tables for APIs and dashboards: directory, profiles, leaderboards and company pages.

Each table is built by a single query plan over all companies rather than one query per company.
"""
