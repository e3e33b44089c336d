"""Reporting layer over the warehouse: metrics, dashboard panels and ad-hoc SQL."""
