"""Versioned layered storage, the loads with their audit rows, and per-application warehouses."""
