"""Document fetch and outbox delivery jobs. These are the only jobs that call the carrier's services."""
