"""Readers of the landed inputs: Bronze snapshots, monthly landings, releases, inflation."""
