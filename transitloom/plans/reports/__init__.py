"""Standard reports, denormalized exports and ad hoc SQL over a published store."""
