"""Writers: the partitioned raw zone, headed CSV exports, warehouse tables, run logs."""
