"""Typed tables of patients, visits, diagnoses and lab results."""
