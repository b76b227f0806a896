"""DataFrame-to-DataFrame operators: reports, bursting, ranking, rendering, delivery,
recipient maintenance and delivery-log queries."""
