"""Models over user behaviour: conversion propensity, segments and exposure forecasts."""
