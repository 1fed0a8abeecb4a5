"""Resumable batch jobs that write their outputs to a store."""
