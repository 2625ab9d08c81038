"""Multi-stage jobs for a scheduler to call: nightly, weekly and full rebuild."""
