"""Writers: lake partitions, the run log, warehouse tables, the keyed payments
table and the serving database."""
