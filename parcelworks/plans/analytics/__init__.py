"""Full-table analytics on statuses, delivery promises, documents and failures."""
