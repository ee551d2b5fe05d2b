"""Reports on revenue, net income and margins."""
