"""Analyses of studies, sites, subjects and sponsors beyond the standard reports."""
