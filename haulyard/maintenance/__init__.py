"""The maintenance domain: failure and repair events, downtime and reliability."""
