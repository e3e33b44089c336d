"""ML on warehouse data: conversion, churn and failure prediction, and anomaly detection."""
