"""Reports on shortages, inventory and stock synchronization with external systems."""
