"""The transport domain: trips, jobs, revenue and margin."""
